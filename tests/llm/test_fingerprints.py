import hashlib
import re

from pyspark.sql.functions import col

from gridbook.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from gridbook.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_corpus

PARAGRAPHS = [f"Paragraph {i}." for i in range(200)]


def reference_root_hash(text):
    def digest(content):
        return hashlib.sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        paragraph_hash = digest(
            "p"
            + "".join(
                digest(f"l{sentence}")
                for sentence in re.split(r"(?<=[.?!] )", paragraph)
            )
        )
        sections[-1] += paragraph_hash
        if not paragraph or paragraph_hash[0] in "01":
            sections.append("")
    return digest(
        "r" + "".join(digest(f"s{section}") for section in sections if section)
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(documents):
    variants = [
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "\n",
        "a. b",
        "a.\nb",
        "a. b! ",
        "\n".join(PARAGRAPHS * 300),
    ]
    docs = make_edge_case_corpus() + list(enumerate(variants))
    result_df = fingerprint_documents(documents(docs))
    expected = [(doc_id, reference_root_hash(text), "row") for doc_id, text in docs]
    assert_same_rows(result_df.select("doc_id", "fingerprint", "row"), expected)
    assert len({reference_root_hash(text) for _, text in docs}) == len(
        {text or "" for _, text in docs}
    )


def test_similarity_is_fraction_of_characters_in_shared_sentences(spark):
    cases = [
        ("abc\ndef", "abc\ndef", 1.0),
        ("abc\ndef", "abc\nxyz", 0.5),
        ("abcdefg\nx", "new\nabcdefg", 16 / 22),
        ("Same. Before", "Same. Behind", 0.5),
        ("abc", "abd", 0.0),
        (None, "", 1.0),
        (None, "abc", 0.0),
    ]
    df = create_local_table(spark, "a string, b string", cases)
    assert_same_rows(
        df.select(
            "a", "b", tree_similarity(merkle_tree(col("a")), merkle_tree(col("b")))
        ),
        cases,
    )


def test_tree_diff_locates_edited_paragraphs(documents):
    edited = [
        *PARAGRAPHS[:10],
        "Inserted.",
        *PARAGRAPHS[10:150],
        "Rewritten.",
        *PARAGRAPHS[151:],
    ]
    before_df = fingerprint_documents(
        documents([(1, "\n".join(PARAGRAPHS)), (2, "same"), (None, None)])
    )
    after_df = fingerprint_documents(
        documents([(1, "\n".join(edited)), (2, "same"), (3, "new"), (None, "")])
    )
    assert_same_rows(
        locate_edits(before_df, after_df).select("doc_id", "paragraph"),
        [(1, 10), (1, 151), (3, 0)],
    )
    old_hashes, new_hashes = (
        set(df.where("doc_id = 1").select("tree.sections.hash").first()[0])
        for df in (before_df, after_df)
    )
    assert len(new_hashes) > 15 and len(new_hashes - old_hashes) <= 4


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(documents):
    result_df = fingerprint_documents(documents([]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert result_df.count() == 0 and not any(
        node in plan for node in ("EvalPython", "InPandas", "InArrow")
    )
