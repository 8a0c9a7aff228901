"""Merkle tree fingerprints of documents, built entirely from Spark SQL expressions.

The tree has four levels: root, sections, paragraphs and sentences (the leaves). Paragraphs are split on line feeds.
Sections use content-defined chunking: a section ends after a blank paragraph or one whose hash meets the boundary
condition (one in eight on average), so inserting a paragraph affects only the section that contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gridbook.llm.corpus import nest_row, let, unnest_row, text_or_empty

# Matches after ".", "?" or "!" plus a space. The match is zero-width, so splitting on it drops no characters.
_SENTENCE_END = r"(?<=[.?!] )"


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a struct of the `root` hash and its `sections`.

    A section has a `hash`, its `paragraphs` and the index of its `first` paragraph. A paragraph has a `hash` and
    `leaves`, and a leaf has a `hash` and a `weight` (character count plus one). Hashes are hex-encoded SHA-256 with a
    per-level input prefix, so roots are equal only for equal texts. Null text is treated as an empty string.
    """

    def build_root(sections: Column) -> Column:
        return struct(
            _parent_hash("r", sections).alias("root"), sections.alias("sections")
        )

    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return let(let(paragraphs, _build_section_nodes), build_root)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each document's Merkle `tree` and its root hash as `fingerprint`.

    Rows are processed independently. Empty input produces empty output.
    """
    nested = nest_row(docs, merkle_tree(text_or_empty()).alias("tree"))
    return unnest_row(nested, fingerprint=col("tree.root"), tree=col("tree"))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the weighted Dice coefficient (0 to 1) of two trees' leaves. Duplicate leaves count once."""

    def get_distinct_leaves(tree: Column) -> Column:
        # Encode leaves as strings so the intersection is hash-based; structs would be compared pairwise.
        leaves = flatten(flatten(tree["sections"]["paragraphs"])["leaves"])
        return array_distinct(
            transform(leaves, lambda leaf: concat_ws(":", leaf["weight"], leaf["hash"]))
        )

    def sum_weights(leaves: Column) -> Column:
        return aggregate(
            leaves,
            lit(0.0),
            lambda total, leaf: total + substring_index(leaf, ":", 1).cast("int"),
        )

    def compute_dice(leaf_sets: Column) -> Column:
        return (
            2
            * sum_weights(array_intersect(leaf_sets[0], leaf_sets[1]))
            / sum_weights(flatten(leaf_sets))
        )

    similarity = let(
        array(get_distinct_leaves(left), get_distinct_leaves(right)), compute_dice
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `doc_id`, `section` and `paragraph` for paragraphs in `after` missing from the same `doc_id` in `before`.

    Both inputs come from `fingerprint_documents`, and indices are zero-based. The diff descends only where hashes
    differ, pruning documents and sections whose hashes match. Swap the arguments to find deletions.
    """

    def drop_unchanged(old: DataFrame, new: DataFrame) -> list[DataFrame]:
        def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
            right = right.select(
                col("doc_id").alias("other_id"), col("hash").alias("other_hash")
            )
            join_condition = col("doc_id").eqNullSafe(col("other_id")) & (
                col("hash") == col("other_hash")
            )
            return left.join(right.distinct(), join_condition, "left_anti")

        return [anti_join(old, new), anti_join(new, old)]

    def select_roots(docs: DataFrame) -> DataFrame:
        return docs.select("doc_id", col("tree.root").alias("hash"), "tree.sections")

    def explode_sections(trees: DataFrame) -> DataFrame:
        exploded = trees.select(
            "doc_id", posexplode("sections").alias("section", "branch")
        )
        return exploded.select("doc_id", "section", "branch.*")

    def explode_paragraphs(sections: DataFrame) -> DataFrame:
        exploded = sections.select(
            "doc_id",
            "section",
            "first",
            posexplode("paragraphs.hash").alias("nth", "hash"),
        )
        return exploded.withColumn("paragraph", col("first") + col("nth"))

    versions = [before, after]
    for extract_level in (select_roots, explode_sections, explode_paragraphs):
        versions = drop_unchanged(*map(extract_level, versions))
    return versions[1].select("doc_id", "section", "paragraph")


def _build_paragraph_node(text: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return struct(
            _hash("l", sentence).alias("hash"), (length(sentence) + 1).alias("weight")
        )

    def build_node(leaves: Column) -> Column:
        return struct(_parent_hash("p", leaves).alias("hash"), leaves.alias("leaves"))

    return let(transform(split(text, _SENTENCE_END), build_leaf), build_node)


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        digest = element_at(paragraphs, position)["hash"]
        blank_digest = _hash("p", _hash("l", lit("")))
        return (
            (digest < "2") | (digest == blank_digest) | (position == size(paragraphs))
        )

    def split_sections(ends: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            children = F.slice(paragraphs, start + 1, end - start)
            return struct(
                _parent_hash("s", children).alias("hash"),
                start.alias("first"),
                children.alias("paragraphs"),
            )

        return transform(ends, build_section)

    return let(
        F.filter(sequence(lit(1), size(paragraphs)), is_section_end), split_sections
    )


def _parent_hash(level_prefix: str, children: Column) -> Column:
    return _hash(level_prefix, array_join(children["hash"], ""))


def _hash(level_prefix: str, content: Column) -> Column:
    return sha2(concat(lit(level_prefix), content), 256)
