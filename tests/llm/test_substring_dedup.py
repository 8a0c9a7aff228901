import hashlib

import numpy as np

from gridbook.llm import queries
from gridbook.llm.substring_dedup import ReferenceIndex, remove_copied_words
from tests.comparing import as_rows, assert_same_rows
from tests.llm.corpora import make_edge_case_corpus, place, split_words


def brute_force(docs, length):
    """Yield each document's ID, word count, removed word count and remaining text."""

    def ngrams(words):
        return [
            (start, tuple(words[start : start + length]))
            for start in range(len(words) - length + 1)
        ]

    first_seen = {}
    for doc_id, text in sorted(docs, key=lambda doc: place(doc[0])):
        for _, ngram in ngrams(split_words(text)):
            first_seen.setdefault(ngram, place(doc_id))
    for doc_id, text in docs:
        words = split_words(text)
        duplicate_starts = [
            start for start, ngram in ngrams(words) if first_seen[ngram] < place(doc_id)
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def test_edge_cases_match_brute_force(spark, corpus_dir):
    expected = [
        (*row, hashlib.sha256(kept_text.encode()).hexdigest())
        for *row, kept_text in brute_force(make_edge_case_corpus(), 13)
    ]
    assert_same_rows(
        queries.copied_words(spark, corpus_dir(make_edge_case_corpus())), expected
    )


def test_high_frequency_anchors_do_not_affect_results(documents):
    deduped_df = remove_copied_words(
        documents(make_edge_case_corpus()), min_words=8, max_holders=6
    )
    rows = as_rows(deduped_df.select("doc_id", "n_words", "n_removed", "kept"))
    assert_same_rows(
        [(*row, " ".join(split_words(kept_text))) for *row, kept_text in rows],
        brute_force(make_edge_case_corpus(), 8),
    )
    assert deduped_df.select("row", "shard", "`a.b`").distinct().collect() == [
        ("row", "shard", "a.b")
    ]


def test_removes_duplicate_across_factor_boundary_and_preserves_whitespace(documents):
    docs = [
        (1, "a b c d e f"),
        (2, "b c d e f g"),
        (3, "own\tstart\na b c d e f g own\n\nend"),
    ]
    deduped_df = remove_copied_words(documents(docs), min_words=6).filter("doc_id = 3")
    assert as_rows(deduped_df.select("spans", "kept")) == [
        ([{"start": 2, "end": 9}], "own\tstart\nown\n\nend")
    ]


def test_empty_input(documents):
    assert remove_copied_words(documents([])).count() == 0


def test_factorization_is_greedy_and_references_only_earlier_blocks():
    blocks = {
        1: [1, 2, 3],
        2: [3, 4, 5, 6],
        5: [1, 2, 3, 4, 5, 9, 9, 1, 2],
        7: [1, 2, 3, 4, 5, 9],
    }
    symbols = np.concatenate(
        [[*block, -block_id] for block_id, block in blocks.items()]
    )
    index = ReferenceIndex(
        symbols, np.repeat(list(blocks), [len(block) + 1 for block in blocks.values()])
    )
    factors = index.factor(np.array([9]), np.array([18]))
    assert list(zip(factors.starts - 9, factors.lengths)) == [
        (0, 3),
        (3, 2),
        (5, 0),
        (6, 0),
        (7, 2),
    ]
