"""Predefined queries that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from gridbook.llm import language, mixing, packing, sharding, tokens
from gridbook.llm.corpus import (
    WHITESPACE_PATTERN,
    read_documents,
    read_embeddings,
    text_or_empty,
)
from gridbook.llm.embedding_dedup import embedding_components
from gridbook.llm.jaccard import jaccard_components
from gridbook.llm.line_dedup import remove_aligned_lines
from gridbook.llm.substring_dedup import remove_copied_words
from gridbook.llm.suffix_dedup import remove_repeated_bytes

SHARDS = 16
SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
PADDING = 0


def rotating_weights(sources: Sequence[mixing.Source]) -> dict[mixing.Source, float]:
    """Assign each source a weight, cycling through 3, 1 and 2."""
    return dict(zip(sources, cycle([3, 1, 2])))


TRAINING_MIX = mixing.MixConfig(
    rotating_weights, scale=1.5, max_epochs=2, shards=SHARDS
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def training_documents(docs: DataFrame) -> DataFrame:
    """Return the documents that have a non-null id and are not held out."""
    return docs.filter(col("doc_id").isNotNull() & ~is_held_out())


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize each document and split its token ids into pieces that fit a training sequence."""
    return tokens.token_pieces(
        docs, tokens.tokenizer_file(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    checksums = training_pieces(docs).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksums, SEQUENCE_TOKENS)


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the rows of `packing_layout` with the token `ids` as well as their checksum."""
    return packing.pack_pieces(training_pieces(docs), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def training_sequences(packed: DataFrame) -> DataFrame:
    """Assemble the output of `packed_tokens` into one row of padded token ids per sequence."""
    return packing.assemble_sequences(packed, SEQUENCE_TOKENS, PADDING)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.95, its connected component, and whether it is retained."""
    return embedding_components(read_embeddings(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at Jaccard similarity 0.75 on five-word shingles."""
    return jaccard_components(read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and a hash of the remainder."""
    deduped = remove_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_spans = size("spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents and return removal counts and a hash of the remainder."""
    deduped = remove_copied_words(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    single_spaced = trim(regexp_replace("kept", f"{WHITESPACE_PATTERN}+", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines that also occur in an earlier document."""
    return remove_aligned_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per piece."""
    return packing_layout(read_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of near-equal byte size, keeping identical texts in the same shard."""
    keyed_docs = sharding.with_sharding_columns(read_documents(spark, data_dir))
    projected = keyed_docs.select(
        "doc_id",
        "size",
        "group_key",
        "row_key",
        crc32(text_or_empty()).alias("text_crc32"),
    )
    # Balancing by bytes does not guarantee stable assignments when a shard is added.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned = sharding.assign_shards(projected, SHARDS)
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(training_documents(docs))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    word_counts = mixing.count_words(read_documents(spark, data_dir)).select(
        "doc_id", "source", "size"
    )
    return mixing.mix_sources(word_counts, TRAINING_MIX).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
