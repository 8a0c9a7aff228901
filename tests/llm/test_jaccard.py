import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridbook.llm import arrays, queries
from gridbook.llm.jaccard import (
    SimilarityConfig,
    bitmap_signatures,
    drop_near_duplicates,
    jaccard_components,
    overlap_bounds,
)
from tests.building import read_rows
from tests.comparing import as_rows, assert_same_rows
from tests.llm.corpora import (
    make_edge_case_corpus,
    find_component_ids,
    generate_text,
    mutate_text,
    split_words,
)


def brute_force(docs, percent=75, width=5):
    def get_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, len(words[:1])))
        }

    ids = [doc_id for doc_id, _ in docs]
    shingles = [get_shingles(text) for _, text in docs]
    pairs = combinations([row for row in range(len(docs)) if shingles[row]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    return list(zip(ids, map(len, shingles), find_component_ids(ids, edges)))


def test_edge_cases_match_brute_force(documents):
    assert_same_rows(
        jaccard_components(documents(make_edge_case_corpus())),
        brute_force(make_edge_case_corpus()),
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(queries.similar_documents(spark, sample_dir), brute_force(docs))


def test_pair_at_exact_threshold_matches_across_size_bands(documents):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}-{i}" for i in range(num_shingles + 4))

    specs = [
        (f"{k}{extra}", size)
        for k in range(1, 40)
        for extra in (0, 1)
        for size in (3 * k, 4 * k + extra)
    ]
    docs = list(enumerate(make_text(*spec) for spec in specs))
    expected = brute_force(docs)
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) == 39
    assert_same_rows(jaccard_components(documents(docs)), expected)


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (60, 1)])
def test_skewed_buckets_match_brute_force(documents, percent, width):
    near_duplicates = [
        mutate_text(generate_text("crowd", 60), 1 + i % 5, i) for i in range(90)
    ]
    docs = list(
        enumerate(
            near_duplicates + [generate_text(i, 6, vocabulary=9) for i in range(150)]
        )
    )
    config = SimilarityConfig(percent / 100, width, tile_sets=3)
    assert_same_rows(
        jaccard_components(documents(docs), config), brute_force(docs, percent, width)
    )


def test_dedup_keeps_one_unmodified_row_per_component(documents):
    text = generate_text("kept", 100)
    docs_df = documents(
        [
            (3, text),
            *[(2, mutate_text(text, 1, 0))] * 2,
            (7, "other"),
            (8, None),
            (9, ""),
        ]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df, {row for row in as_rows(docs_df) if row[0] != 3})


def test_empty_input(documents):
    assert jaccard_components(documents([])).count() == 0


@settings(deadline=None)
@given(*[st.sets(st.integers(0, 300), min_size=1)] * 2)
def test_bitmap_bound_never_underestimates_overlap(left, right):
    hashes = arrays.mix64(np.array([*left, *right], np.uint64)).view(np.int64)
    signatures = bitmap_signatures(hashes, np.array([0, len(left), len(hashes)]))
    assert overlap_bounds(signatures[0], signatures[1:], len(hashes))[0] >= len(
        left & right
    )
