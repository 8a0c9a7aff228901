import zlib
from collections import Counter
from itertools import accumulate, cycle

import corpus_pipeline
from gridbook.llm import queries
from tests.building import read_rows
from tests.comparing import as_rows, assert_same_rows
from tests.llm.corpora import make_edge_case_corpus, mutate_text


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, corpus_dir, tmp_path
):
    docs = [tuple(row.values()) for row in read_rows(sample_dir, "documents")]
    base_doc = next(
        doc
        for doc in docs
        if doc[2] == "en" and doc[1].count("\n") > 5 and "!!" not in doc[1]
    )
    reversed_text = " ".join(base_doc[1].split()[::-1])
    injected = {
        1000: "12345 67890",
        1001: None,
        1002: base_doc[1],
        1003: f"{base_doc[1]}\n{reversed_text[:300]}",
        1004: reversed_text,
        1005: mutate_text(reversed_text, 1, seed=0),
    }
    data_dir = corpus_dir(
        docs
        + [
            (doc_id, text, "en", "src0", len(text or ""))
            for doc_id, text in injected.items()
        ]
    )
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    lang_filtered, trimmed, deduped, mixed = (Counter(as_rows(df)) for df in stage_dfs)
    retained_ids = [
        sorted(row[0] for row in stage if row[0] in injected)
        for stage in (lang_filtered, trimmed, deduped)
    ]
    assert retained_ids == [[1002, 1003, 1004, 1005], [1003, 1004, 1005], [1003, 1004]]
    assert {doc for doc in docs if len(doc[1]) > 100} <= set(lang_filtered)
    assert (1003, reversed_text[:300], "en", "src0", 300) in trimmed
    assert set(mixed) <= set(deduped) <= set(trimmed) and set(mixed.values()) == {1, 2}
    assert Counter(as_rows(packed_df.filter("start = 0").select("doc_id"))) == Counter(
        row[:1] for row in mixed.elements()
    )

    corpus_pipeline.write_sequences(spark, str(tmp_path / "out"))
    sequences = as_rows(spark.read.parquet(str(tmp_path / "out" / "sequences")))
    assert {len(ids) for *_, ids in sequences} == {4 * 4096}
    written_chunks = [
        (
            sequence_id,
            offset,
            doc_id,
            zlib.crc32(ids[4 * offset : 4 * (offset + length)]),
        )
        for sequence_id, doc_ids, lengths, ids in sequences
        for doc_id, length, offset in zip(
            doc_ids, lengths, accumulate(lengths, initial=0)
        )
    ]
    assert_same_rows(
        packed_df.select("sequence_id", "offset", "doc_id", "ids_crc32"), written_chunks
    )


def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, documents, tmp_path
):
    labels = cycle([("en", "a"), (None, None), ("en", None), (None, "b")])
    docs_df = documents(
        [(*doc, *label) for doc, label in zip(make_edge_case_corpus(), labels)]
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, "").write.parquet(str(tmp_path / name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, "").filter("start = 0").count()
        == docs_df.count()
        > 0
    )


def test_packed_table_stores_token_ids_and_is_sufficient_to_write_sequences(
    spark, documents, tmp_path
):
    docs_df = documents(make_edge_case_corpus())
    corpus_pipeline.pack_sequences(spark, docs_df, "").write.parquet(
        str(tmp_path / "packing")
    )
    packed_df = spark.read.parquet(str(tmp_path / "packing"))
    chunks_df = queries.training_pieces(docs_df)
    assert_same_rows(packed_df.select(chunks_df.columns), chunks_df)

    corpus_pipeline.write_sequences(spark, str(tmp_path))
    ids_by_sequence = {}
    for chunk in packed_df.orderBy("offset").collect():
        ids_by_sequence[chunk["sequence_id"]] = (
            ids_by_sequence.get(chunk["sequence_id"], b"") + chunk["ids"]
        )
    sequences_df = spark.read.parquet(str(tmp_path / "sequences")).select(
        "sequence_id", "ids"
    )
    assert_same_rows(
        sequences_df,
        [
            (sequence_id, ids.ljust(4 * 4096, b"\0"))
            for sequence_id, ids in ids_by_sequence.items()
        ],
    )


def test_empty_input(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).count() == 0
