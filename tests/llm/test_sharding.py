import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from gridbook.llm import queries
from gridbook.llm.sharding import (
    assign_shards,
    schedule_groups,
    with_sharding_columns,
    write_shards,
)
from tests.comparing import as_rows, assert_same_rows
from tests.llm.corpora import make_edge_case_corpus, generate_text


def greedy_shard_loads(sizes, num_shards):
    """Return per-shard loads after assigning groups, largest first, to the least-loaded shard."""
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def test_edge_case_sharding_matches_greedy_reference(spark, corpus_dir):
    docs = make_edge_case_corpus() + [
        (1000 + n, "hot" if n % 3 else f"tie {n:04}") for n in range(600)
    ]
    rows = as_rows(queries.balanced_shards(spark, corpus_dir(docs)))
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs],
    )

    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for _, size, checksum, strategy, shard, slot, grown_shard in rows:
        assert (strategy, grown_shard) == ("bytes", None)
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_checksum[checksum].add(shard)
    group_sizes = [
        (len(text) + 1) * copies
        for text, copies in Counter(text for _, text in encoded_docs).items()
    ]
    assert [loads[shard] for shard in range(16)] == greedy_shard_loads(group_sizes, 16)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())


def test_written_shards_preserve_columns_and_are_independent_of_row_order(
    spark, documents, tmp_path
):
    docs = [(doc_id, generate_text(doc_id % 30, 5)) for doc_id in range(50)]
    assigned_df = assign_shards(with_sharding_columns(documents(docs)), 3)
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        [f"`{name}`" for name in assigned_df.columns]
    )
    assert_same_rows(
        written_df, assign_shards(with_sharding_columns(documents(docs[::-1])), 3)
    )
    assert written_df.select("lot", "group", "row").distinct().collect() == [
        ("lot", "group", "row")
    ]


def test_empty_input(spark, corpus_dir):
    assert queries.balanced_shards(spark, corpus_dir([])).count() == 0


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60) | st.just(1000), st.integers(1, 40)),
    st.integers(1, 6),
)
def test_batched_scheduling_matches_sequential_assignment(histogram, num_shards):
    loads = [0] * num_shards
    for size, groups_per_shard in schedule_groups(
        sorted(histogram.items(), reverse=True), num_shards
    ):
        assert groups_per_shard.total() == histogram[size]
        loads = [
            load + size * groups_per_shard[shard] for shard, load in enumerate(loads)
        ]
    assert loads == greedy_shard_loads(Counter(histogram).elements(), num_shards)
