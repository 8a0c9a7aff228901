import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridbook.llm import queries
from gridbook.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from gridbook.llm.tokens import CachingEncoder, token_pieces, tokenizer_file
from gridbook.sources.tables import create_local_table
from tests.comparing import as_rows, assert_same_rows
from tests.llm.corpora import make_edge_case_corpus


def reference_chunks(docs, max_tokens):
    """Yield (doc_id, start offset, document token count, token ids) for each chunk."""
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            yield doc_id, start, len(ids), ids[start : start + max_tokens]


def sequence_lengths(packed_df):
    lengths = []
    rows = sorted(as_rows(packed_df.select("sequence_id", "offset", "length")))
    for sequence_id, chunks in groupby(rows, lambda row: row[0]):
        _, offsets, sizes = zip(*chunks)
        assert (
            sequence_id == len(lengths)
            and list(offsets) == [0, *accumulate(sizes)][:-1]
        )
        lengths.append(sum(sizes))
    return lengths


def test_every_edge_case_token_is_in_exactly_one_chunk(spark, corpus_dir):
    packed_df = queries.packed_pieces(spark, corpus_dir(make_edge_case_corpus()))
    expected = [
        (*metadata, len(ids), zlib.crc32(ids))
        for *metadata, ids in reference_chunks(make_edge_case_corpus(), 4096)
    ]
    assert_same_rows(
        packed_df.select("doc_id", "start", "doc_tokens", "length", "ids_crc32"),
        expected,
    )
    assert max(sequence_lengths(packed_df)) == 4096


def test_padding_overhead_is_low(spark, sample_dir):
    lengths = sequence_lengths(queries.packed_pieces(spark, sample_dir))
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) / 4096 + 2


def test_token_ids_round_trip_through_sequences(documents):
    docs = make_edge_case_corpus()[:25]
    chunks_df = token_pieces(
        documents(docs), tokenizer_file(queries.TOKENIZER), end_id=2, max_tokens=64
    )
    unpacked = []
    for _, doc_ids, lengths, data in as_rows(
        assemble_sequences(pack_pieces(chunks_df, 64), 64, pad_id=70_000)
    ):
        *chunks, padding = np.split(
            np.frombuffer(data, "<u4"), list(accumulate(lengths))
        )
        assert padding.tolist() == [70_000] * (64 - sum(lengths))
        unpacked += [(doc_id, chunk.tolist()) for doc_id, chunk in zip(doc_ids, chunks)]
    assert_same_rows(
        unpacked,
        [(doc_id, ids.tolist()) for doc_id, _, _, ids in reference_chunks(docs, 64)],
    )


def test_empty_input(spark, corpus_dir):
    assert queries.packed_pieces(spark, corpus_dir([])).count() == 0


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_local_table(
                spark, "doc_id bigint, start bigint, length bigint", [(1, 0, length)]
            ),
            8,
        )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_tokenizer(name, by_word):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = CachingEncoder(tokenizer.to_str())
    assert encoder.by_word == by_word
    for texts in (
        ["", "ΟΔΟΣ it's a ́é İ 12", "a<|endoftext|>b \x1c\x85"],
        ["It's Größe?! a.b", "  "],
        [""],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_assigns_chunk_to_shortest_pack():
    patterns = shortest_pack_first({8: 1, 6: 1, 2: 1}, 10)
    assert sorted(pattern.runs for pattern in patterns) == [((6, 1), (2, 1)), ((8, 1),)]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 12)))
def test_histogram_packing_matches_sequential_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs.sort()
        packs = (
            [packs[0] + length, *packs[1:]]
            if packs and packs[0] + length <= 16
            else [*packs, length]
        )
    patterns = shortest_pack_first(histogram, 16)
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(packs)
    packed_lengths = [
        length
        for pattern in patterns
        for length, repeats in pattern.runs
        for _ in range(repeats * pattern.sequences)
    ]
    assert Counter(packed_lengths) == histogram
