import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridbook.llm import arrays
from tests.llm.corpora import split_words


@settings(deadline=None)
@given(st.lists(st.text("ab \t\né\x00\x1c", max_size=30), max_size=6))
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    data, offsets = arrays.flat_bytes(pa.array(["skipped", *texts])[1:])
    spans = arrays.find_words(data, offsets)
    words = [
        data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    assert [words[a:b] for a, b in zip(spans.offsets, spans.offsets[1:])] == [
        split_words(text) for text in texts
    ]
    hashes = arrays.word_hashes(data, spans).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 14))
def test_window_hashes_and_sliding_min_match_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = arrays.window_hashes(np.array(values, np.uint8), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert arrays.sliding_min(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 8), max_size=40), st.integers(1, 30), st.integers(1, 9))
def test_rebatching_never_splits_a_group(keys, limit, batch_rows):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "text": pa.array(["abc"] * len(keys), pa.string()),
        }
    )
    rebatched = arrays.rebatch_by_group(
        table.to_batches(batch_rows), "key", "text", limit
    )
    batches = [batch["key"].to_pylist() for batch in rebatched]
    assert sum(batches, []) == sorted(keys) and sum(
        len(set(batch)) for batch in batches
    ) == len(set(keys))
