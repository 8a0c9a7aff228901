"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gridbook.llm.arrays import (
    Batches,
    binary_column,
    sizes_to_offsets,
    concat_ranges,
    value_lengths,
    rebatch_by_size,
)
from gridbook.llm.corpus import text_or_empty

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 1 << 22
_WORDS_PER_CALL = 512
_MAX_CACHED_WORDS = 1_000_000

# A plain word is a stem of ASCII or Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,:;!?"
_PLAIN_WORD = f"^(?P<stem>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"

_PROBE_TEXT = " ".join(
    [
        "It's 42  small\twords,\nnée \u0301 «ΟΔΟΣ»\xa0!? \r\n\x0b\x0c'll 語.",
        _LETTERS + _PUNCTUATION,
        *(letter + mark for letter in _LETTERS for mark in _PUNCTUATION),
    ]
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return str(Path(folder) / name)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `max_tokens` tokens.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`, encoded as
    little-endian unsigned 32-bit integers. Null or blank text yields only `end_id`. The tokenizer file is read once and
    broadcast to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(
            _tokenize_and_split,
            definition=definition,
            end_id=end_id,
            max_tokens=max_tokens,
        ),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per distinct word when doing so does not change the output.

    Caching requires a tokenizer that drops whitespace, ignores case and splits punctuation from letters, which is
    checked with a probe text. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        self._forget()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        has_conflict = any(
            re.search(rf"\s|^[{_LETTERS}{_PUNCTUATION}]+$", token)
            for token in added_tokens
        )
        probe = pa.array([_PROBE_TEXT])
        self.by_word = not has_conflict and np.array_equal(
            self._encode_words(probe)[0], self._encode_texts(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        unique_words = words.dictionary.cast(pa.large_string())
        # Split each word in two: (stem, punctuation) for plain words, otherwise (word, empty string).
        stems, punctuation = pc.extract_regex(unique_words, _PLAIN_WORD).flatten()
        parts = pa.concat_arrays(
            [pc.coalesce(pc.utf8_lower(stems), unique_words), punctuation.fill_null("")]
        ).dictionary_encode()
        cache_indices = self._entries(parts.dictionary)[parts.indices.to_numpy()]
        ids, offsets = _take_rows(
            self._ids, self._offsets, cache_indices.reshape(2, -1).T.ravel()
        )
        ids, offsets = _take_rows(ids, offsets[::2].copy(), words.indices.to_numpy())
        return ids, offsets[sizes_to_offsets(value_lengths(word_lists))]

    def _entries(self, unique_parts: pa.Array) -> np.ndarray:
        """Return the cache index of each word part, encoding and caching any that are missing."""
        matches = pc.index_in(self._known, unique_parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_parts), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        missing = np.flatnonzero(cache_indices < 0)
        is_stem = pc.match_substring_regex(
            unique_parts.take(missing), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)

        encoded = [(self._ids, np.diff(self._offsets))]
        for indices, encode in (
            (missing[is_stem], self._encode_stems),
            (missing[~is_stem], self._encode_others),
        ):
            cache_indices[indices] = len(self._known) + np.arange(len(indices))
            parts = unique_parts.take(indices)
            encoded += [
                encode(parts[i : i + _WORDS_PER_CALL])
                for i in range(0, len(parts), _WORDS_PER_CALL)
            ]
            self._known = pa.concat_arrays([self._known, parts])
        self._ids, sizes = map(np.concatenate, zip(*encoded))
        self._offsets = sizes_to_offsets(sizes)
        return cache_indices

    def _encode_stems(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-stem counts. Calls the model directly, as stems need no normalising or splitting."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        sizes = []
        for stem in stems.to_pylist():
            tokens = tokenize(stem.translate(self._spelling))
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        return np.array(ids, ID_TYPE), np.array(sizes)

    def _encode_others(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            parts.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(parts)
        )

    def _as_the_model_sees(self, letter: str) -> str:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)


def _take_rows(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(offsets).take(indices)
    return values.take(concat_ranges(offsets.take(indices), sizes)), sizes_to_offsets(
        sizes
    )


def _tokenize_and_split(
    batches: Batches, definition: Broadcast, end_id: int, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        encoder = encoder or CachingEncoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // max_tokens)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(0, piece_counts) * max_tokens
        lengths = np.minimum(doc_tokens[doc_indices] - starts, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": binary_column(ids, sizes_to_offsets(lengths)),
            }
        )
