import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridbook.llm import queries
from gridbook.llm.induced_sort import SpillWorkspace, sort_suffixes
from gridbook.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_corpus, generate_text


def brute_force(docs, length):
    """Yield each document's ID, byte count, duplicate spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in docs]
    ngram_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if ngram_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_sorted(text, suffixes, max_lcp):
    expected_positions = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in zip(expected_positions, expected_positions[1:])
    ]
    assert (
        suffixes.positions.tolist() == expected_positions
        and suffixes.common.tolist() == [0, *expected_lcp]
    )


def test_edge_cases_match_brute_force(spark, corpus_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(
            make_edge_case_corpus(), 200
        )
    ]
    assert_same_rows(
        queries.repeated_bytes(spark, corpus_dir(make_edge_case_corpus())), expected
    )


def test_high_frequency_anchors_and_disk_spill_do_not_affect_results(documents):
    deduped_df = remove_repeated_bytes(
        documents(make_edge_case_corpus()),
        min_bytes=40,
        max_holders=6,
        memory_items=5000,
    )
    assert_same_rows(
        deduped_df.select("doc_id", "n_bytes", "spans", "kept"),
        brute_force(make_edge_case_corpus(), 40),
    )
    assert deduped_df.select("row", "place", "`a.b`").distinct().collect() == [
        ("row", "place", "a.b")
    ]


def test_match_requires_min_length_within_one_document(documents):
    docs = [
        (1, "0123456789é"),
        (2, "0123456789è"),
        (3, "abcdefghij"),
        (4, "abcdefghij"),
        (5, "01234"),
        (6, "56789é"),
    ]
    deduped_df = remove_repeated_bytes(documents(docs), min_bytes=11).filter(
        "n_removed > 0"
    )
    assert_same_rows(deduped_df.select("doc_id", "kept"), [(1, b"\xa9"), (2, b"\xa8")])


def test_empty_input(documents):
    assert remove_repeated_bytes(documents([])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
    st.sampled_from([1, 4, 200]),
    st.booleans(),
)
def test_induced_sort_matches_naive_sort(
    tmp_path_factory, pattern, repeats, max_lcp, on_disk
):
    text = [*pattern * repeats, 0]
    workspace = SpillWorkspace(
        7, str(tmp_path_factory.getbasetemp()) if on_disk else None
    )
    assert_sorted(text, sort_suffixes(np.array(text), 4, max_lcp, workspace), max_lcp)


@pytest.mark.parametrize("memory_items", [50, 10_000])
def test_sorts_long_runs_and_periodic_text(tmp_path, memory_items):
    text = [
        *b"a" * 600,
        *b"cb" * 40,
        *b"b" * 30,
        *b"abc" * 90,
        *b"b" * 700,
        *b"ac" * 3,
        *b"abc" * 70,
        *b"c" * 9,
        0,
    ]
    assert_sorted(
        text,
        sort_suffixes(
            np.array(text), 256, 200, SpillWorkspace(memory_items, str(tmp_path))
        ),
        200,
    )


def test_sort_spills_to_disk_when_text_exceeds_memory_limit(tmp_path):
    text = np.frombuffer((generate_text("long", 40_000) * 2).encode() + b"\0", np.uint8)
    in_memory = sort_suffixes(text, 256, 200)
    tracemalloc.start()
    on_disk = sort_suffixes(text, 256, 200, SpillWorkspace(16_384, str(tmp_path)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(map(np.array_equal, on_disk, in_memory))
    assert peak_bytes < in_memory.positions.nbytes and not any(tmp_path.iterdir())


def test_rejects_invalid_min_bytes(documents):
    with pytest.raises(ValueError):
        remove_repeated_bytes(documents([]), min_bytes=0)
