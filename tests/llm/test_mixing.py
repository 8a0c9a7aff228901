from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridbook.llm import queries
from gridbook.llm.mixing import (
    MixConfig,
    capped_targets,
    count_words,
    mix_sources,
    mixed_documents,
    sainte_lague,
)
from gridbook.sources.scratch import materialize
from tests.comparing import as_rows, assert_same_rows
from tests.llm.corpora import make_edge_case_corpus, generate_text, split_words

TWO_SOURCE_DOCS = [
    (n, generate_text(n, 20 + n % 7), None, "big" if n % 4 else "small")
    for n in range(400)
]


def test_edge_case_mix_is_within_tolerance_of_targets(spark, corpus_dir):
    sources = ["Z", "a", "￿", "\U0001f3ce", None, "a", "a"]
    docs = [
        (*doc, None, sources[i % 7]) for i, doc in enumerate(make_edge_case_corpus())
    ] + [(900, " ", None, "")]
    sizes = Counter()
    for _, text, _, source in docs:
        sizes[source] += len(split_words(text))
    weights, capped = (
        dict(zip(["", "Z", "a", "￿", "\U0001f3ce", None], [3, 1, 2] * 2)),
        set(),
    )
    for _ in weights:
        remaining = 1.5 * sizes.total() - sum(2 * sizes[name] for name in capped)
        words_per_weight = remaining / sum(
            weights[name] for name in weights.keys() - capped
        )
        capped |= {
            name
            for name in weights
            if words_per_weight * weights[name] > 2 * sizes[name]
        }
    targets = {
        name: 2.0 * sizes[name] if name in capped else words_per_weight * weights[name]
        for name in weights
    }

    rows = as_rows(queries.source_mix(spark, corpus_dir(docs)))
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, _, source in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    sampled_totals = Counter()
    for _, size, source_size, target, sampled_words in rows:
        assert 0 <= sampled_words <= 2 * size
        sampled_totals[source_size, target] += sampled_words
    assert all(
        abs(total - target) <= max(1, target / 500)
        for (_, target), total in sampled_totals.items()
    )
    assert_same_rows(queries.source_mix(spark, corpus_dir(docs[::-1])), rows)


def test_shards_match_target_proportions_without_repeats_within_an_epoch(documents):
    config = MixConfig(
        {"big": 1, "small": 1}, scale=0.8, max_epochs=2, shards=4, block_words=3
    )
    mixed_df = mix_sources(count_words(documents(TWO_SOURCE_DOCS)), config)
    shard_words = Counter()
    sampled_positions = defaultdict(list)
    for doc_id, source, target, spans in as_rows(
        mixed_df.select("doc_id", "source", "target", "spans")
    ):
        for span in spans:
            shard_words[source, span["shard"], target / 4] += span["words"]
            sampled_positions[doc_id, span["epoch"]] += range(
                span["start"], span["start"] + span["words"]
            )
    assert len(shard_words) == 8 and all(
        actual % 3 == 0 and abs(actual - expected) <= 6
        for (*_, expected), actual in shard_words.items()
    )
    assert all(
        positions == list(range(len(positions)))
        for positions in sampled_positions.values()
    )


def test_document_sampling_depends_on_seed(documents):
    docs_df = documents(TWO_SOURCE_DOCS + [(999, "left out", None, "unnamed")])
    config = MixConfig({"big": 1, "small": 9}, 0.8, 2)
    first, second = (
        Counter(as_rows(mixed_documents(docs_df, replace(config, seed=seed))))
        for seed in (1, 2)
    )
    assert first != second and set(first) < set(as_rows(docs_df))
    assert {(row[3], copies) for row, copies in first.items()} == {
        ("big", 1),
        ("small", 2),
    }


def test_document_sampling_matches_sampled_words_without_shuffling_text(documents):
    edge_cases = [
        (900, None, None, "big"),
        (901, " ", None, "small"),
        (None, "no id", None, None),
        (902, "a b", None, None),
    ]
    docs_df = materialize(documents(TWO_SOURCE_DOCS + edge_cases))
    config = MixConfig({"big": 20, "small": 11, None: 1}, 1.7, 3)
    allocations = as_rows(
        mix_sources(count_words(docs_df), config).select("doc_id", "size", "taken")
    )
    expected = [
        (doc_id,)
        for doc_id, size, sampled_words in allocations
        if size
        for _ in range(int(sampled_words / size + 0.5))
    ]
    mixed_df = mixed_documents(docs_df, config)
    assert set(Counter(expected).values()) == {1, 2, 3}
    assert_same_rows(mixed_df.select("doc_id"), expected)
    assert (
        "partitioning" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_duplicate_rows_are_sampled_equally(documents):
    assert (
        mixed_documents(
            documents([(1, "a b", None, "only")] * 4), MixConfig({"only": 1}, 1.5, 2)
        ).count()
        == 8
    )


def test_empty_input_and_null_text(spark, corpus_dir):
    assert queries.source_mix(spark, corpus_dir([])).count() == 0
    assert as_rows(queries.source_mix(spark, corpus_dir([(1, None)]))) == [
        (1, 0, 0, 0.0, 0)
    ]


def test_rejects_too_many_sources(documents):
    with pytest.raises(ValueError, match="more than 1 sources"):
        mix_sources(
            count_words(documents(TWO_SOURCE_DOCS)), MixConfig({}, max_sources=1)
        )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    weights = [Fraction(weight) for weight in (3, 1, 2, 0)]
    assert capped_targets(weights, [10, 500, 50, 9], Fraction(100)) == [10, 40, 50, 0]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=6).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
            )
        ] += 1
    assert sainte_lague(votes, seats) == allocated
