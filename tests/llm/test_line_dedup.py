import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridbook.llm.line_dedup import (
    _with_candidate_lines,
    patience_diff,
    remove_aligned_lines,
)
from gridbook.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_corpus, place, generate_text

A, B, C, D, E = (generate_text(name, 8) for name in "ABCDE")


def run_line_dedup(docs_df, **options):
    return remove_aligned_lines(docs_df, **options).select(
        "doc_id", "text", "n_lines_removed"
    )


def brute_force(docs):
    first_seen = {}
    for doc_id, text in sorted(docs):
        lines, removed = tuple(text.split("\n")), set()
        for start, end in combinations(range(len(lines) + 1), 2):
            block = lines[start:end]
            num_chars = sum(len(line.strip()) for line in block)
            if first_seen.setdefault(block, doc_id) < doc_id and (
                num_chars >= 20 or (num_chars and block == lines)
            ):
                removed.update(range(start, end))
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


@pytest.mark.parametrize("options", [{}, {"long_partner_lines": 0}])
def test_edge_cases_drop_exactly_the_lines_seen_in_earlier_documents(
    documents, options
):
    shuffled = [
        (
            600 + n,
            "\n".join(
                generate_text(line, 3)
                for line in generate_text(n, 9, vocabulary=12).split()
            ),
        )
        for n in range(30)
    ]
    docs = make_edge_case_corpus() + shuffled
    first_seen = {}
    for doc_id, text in sorted(docs, key=lambda doc: place(doc[0])):
        for line in (text or "").split("\n"):
            first_seen.setdefault(line, place(doc_id))

    def make_expected_row(doc_id, text):
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if first_seen[line] == place(doc_id) or not line.strip()
        ]
        return doc_id, text and "\n".join(retained), len(lines) - len(retained)

    assert_same_rows(
        run_line_dedup(documents(docs), min_block_chars=1, **options),
        [make_expected_row(*doc) for doc in docs],
    )


def test_removes_duplicate_blocks_and_keeps_short_matches(documents):
    original = [A, "", "ok", B, "yes", C]
    docs = {
        1: original,
        2: [D, A, "", "ok", B, E],
        3: ["own", "yes", "", "lines"],
        4: original,
        5: [C, "mine", A, C],
    }
    assert_same_rows(
        run_line_dedup(
            documents([(doc_id, "\n".join(lines)) for doc_id, lines in docs.items()])
        ),
        [
            (1, "\n".join(original), 0),
            (2, f"{D}\n{E}", 4),
            (3, "own\nyes\n\nlines", 0),
            (4, "", 6),
            (5, "mine", 3),
        ],
    )


def test_removes_duplicate_block_whose_lines_first_appeared_separately(documents):
    menu = "Home\nAbout us\nContact\nPrivacy policy"
    unchanged = [
        (1, "Home\nContact"),
        (2, "About us\nPrivacy policy"),
        (3, menu),
        (5, A),
    ]
    docs = [*unchanged, (4, menu), (6, f"{A}\nok"), (7, f"{B}\n{A}\nok\n{C}")]
    expected = [
        *((*doc, 0) for doc in unchanged),
        (4, "", 4),
        (6, "ok", 1),
        (7, f"{B}\n{C}", 2),
    ]
    assert_same_rows(run_line_dedup(documents(docs)), expected)


@pytest.mark.parametrize("options", [{}, {"long_partner_lines": 0}])
def test_short_line_blocks_match_brute_force(documents, options):
    rng = random.Random(0)
    pool = ["", "", " ", "ok", "Home", "Contact", "About us", "Privacy policy", A]
    docs = [
        (i // 2, "\n".join(rng.choices(pool, k=rng.randint(12, 30))))
        for i in range(200)
    ]
    assert_same_rows(
        run_line_dedup(documents(docs), **options), list(brute_force(docs))
    )


def test_empties_short_document_contained_in_earlier_document(documents):
    unchanged = [
        (1, "Hi."),
        (2, "no\nor\nyes"),
        (3, f"{A}\nyes\nno\n\n{B}"),
        (4, "Hi.\nown"),
        (5, " \n"),
        (6, " \n"),
    ]
    duplicates = [(7, "Hi."), (8, "yes\nno\n"), (9, "or")]
    expected = [*((*doc, 0) for doc in unchanged), (7, "", 1), (8, "", 3), (9, "", 1)]
    assert_same_rows(run_line_dedup(documents(unchanged + duplicates)), expected)


def test_short_documents_match_brute_force(documents):
    rng = random.Random(1)
    pool = ["", "", "a", "ok", "Home", "Contact", "Privacy policy"]
    docs = [
        (i // 2, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(400)
    ]
    assert_same_rows(
        run_line_dedup(documents(docs), long_partner_lines=5), list(brute_force(docs))
    )


def test_handles_high_frequency_line_and_long_documents(documents):
    long_doc_lines = [f"line number {i} of a long listing" for i in range(20_000)]
    docs = [(doc_id, f"{A}\nown {doc_id}") for doc_id in range(300)]
    docs += [(300, "\n".join(long_doc_lines)), (301, "\n".join(long_doc_lines[::-1]))]
    result_df = remove_aligned_lines(documents(docs))
    expected = [
        (0, 0),
        *((doc_id, 1) for doc_id in range(1, 300)),
        (300, 0),
        (301, 20_000),
    ]
    assert_same_rows(result_df.select("doc_id", "n_lines_removed"), expected)
    assert result_df.select("lines", "stays", "`a.b`").distinct().collect() == [
        ("lines", "stays", "a.b")
    ]


def test_long_candidate_is_not_replicated_to_matching_documents(spark):
    blank, title, notice = 0, 1, 2
    long_doc = [line for i in range(10, 5000) for line in (i, blank)] + [
        title,
        blank,
        notice,
        9,
    ] * 50
    docs = [long_doc, *([-i, title, blank, notice, blank] for i in range(1, 200))]
    rows = [
        (i, 0, lines, [0 if line == blank else 30 for line in lines])
        for i, lines in enumerate(docs)
    ]
    line_hashes_df = create_local_table(
        spark,
        "place bigint, variant bigint, lines array<bigint>, chars array<int>",
        rows,
    )
    candidates_df = _with_candidate_lines(line_hashes_df, long_lines=256).select(
        "place", "lines"
    )
    excerpts = [(i, [title, blank, notice, None]) for i in range(1, 200)]
    # The long document has no blank line after the notice, so that sequence first appears in document 1.
    assert_same_rows(candidates_df, excerpts + [(i, docs[1]) for i in range(2, 200)])


def test_candidate_excerpts_give_same_result_as_full_replication(documents):
    def make_text(doc_id):
        pool = [
            "",
            "",
            "",
            "ok",
            "yes",
            *(f"line {n}" for n in range(doc_id // 4, doc_id // 4 + 6)),
        ]
        return "\n".join(random.Random(doc_id).choices(pool, k=120 - doc_id))

    docs_df = documents([(doc_id, make_text(doc_id)) for doc_id in range(110)])
    baseline = run_line_dedup(docs_df, min_block_chars=12).collect()
    assert (
        sum(0 < row["n_lines_removed"] < 120 - row["doc_id"] for row in baseline) > 80
    )
    assert_same_rows(
        run_line_dedup(docs_df, min_block_chars=12, long_partner_lines=0),
        list(map(tuple, baseline)),
    )


def test_empty_input(documents):
    assert run_line_dedup(documents([])).count() == 0


def test_unique_lines_anchor_the_alignment():
    assert patience_diff([0, 0, 0, 1, 2], [1, 2, 0, 0, 0]) == [(3, 0), (4, 1)]


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 6), max_size=25)] * 2)
def test_alignment_is_a_common_subsequence(left, right):
    matches = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in matches) and bool(matches) == bool(
        set(left) & set(right)
    )
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(matches)
    )
    assert patience_diff(left, left) == [(i, i) for i in range(len(left))]
