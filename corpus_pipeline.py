"""From raw documents to packed training sequences, in five stages that each read what the one before it wrote.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>

The final stage writes each chunk's token ids and position. Running as a script also assembles them into `sequences`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from gridbook.llm import jaccard, language, line_dedup, mixing, queries
from gridbook.llm.corpus import WORD_PATTERN, nest_row, read_documents, unnest_row
from gridbook.session import build_session
from gridbook.sources.scratch import scratch_path, scratch_scope

# Text that is ambiguous between two languages scores about 0.5; plain prose scores above 0.9.
MIN_LANGUAGE_SCORE = 0.55


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low language score, using a model fitted on those labeled with `lang`.

    If no document is labeled, there is no training data and every document containing a letter is kept.
    """
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs), MIN_LANGUAGE_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents left with no words as a result."""
    deduped_df = line_dedup.remove_aligned_lines(nest_row(docs, "doc_id", "text"))
    is_unchanged = col("n_lines_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unnest_row(
        deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
        n_chars=n_chars,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard threshold of 0.75 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears once for each time it is sampled."""
    return mixing.mixed_documents(docs, queries.TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a training sequence."""
    return queries.packed_tokens(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each writes a table to `output_dir` (default: scratch space)."""
    output_dir = output_dir or scratch_path(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def write_sequences(spark: SparkSession, output_dir: str) -> None:
    """Write the `sequences` table of padded token ids from the packing output of `run`."""
    with scratch_scope(spark):
        packed_df = spark.read.parquet(f"{output_dir}/packing")
        queries.training_sequences(packed_df).write.parquet(f"{output_dir}/sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.data, arguments.output)
    write_sequences(session, arguments.output)
