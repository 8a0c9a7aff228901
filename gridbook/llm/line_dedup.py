"""Remove lines duplicated from earlier documents by aligning overlapping documents with patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    pmod,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridbook.llm.arrays import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    value_lengths,
    rebatch_by_size,
)
from gridbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    nest_row,
    doc_key_exprs,
    shuffle_partitions,
    unnest_row,
    text_or_empty,
)
from gridbook.sources.scratch import materialize

Match = tuple[int, int]

MIN_BLOCK_CHARS = 20

_DOC_KEY_FIELDS = dict.fromkeys(DOC_KEY_COLUMNS, pa.int64())
_KEEP_MASK_SCHEMA = pa.schema({**_DOC_KEY_FIELDS, "stays": pa.list_(pa.bool_())})
_RUNS_SCHEMA = pa.schema(
    {
        **_DOC_KEY_FIELDS,
        "n_lines": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "run": pa.int64(),
        "may_go": pa.bool_(),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        **_DOC_KEY_FIELDS,
        "first": pa.struct({**_DOC_KEY_FIELDS, "n_lines": pa.int32()}),
        "holders": pa.int64(),
        "evidence": pa.list_(pa.list_(pa.int32())),
        "lines": pa.list_(pa.int64()),
    }
)
_LINES_PER_BATCH = 1 << 15

# Must be odd to be invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_aligned_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    long_partner_lines: int = 256,
) -> DataFrame:
    """Remove blocks of lines that align with an earlier document from each `text`, and add `n_lines_removed`.

    A line is removed if it belongs to a block of consecutive lines that also appears in an earlier document and has at
    least `min_block_chars` characters, excluding each line's leading and trailing whitespace. A shorter block is
    removed only if it is the whole document and not entirely blank.

    Each minimal run of lines with that many characters pairs a document with a candidate: the first document containing
    the run. The number of pairs is therefore linear in the run's frequency rather than quadratic. Minimal runs cover
    every block, so none is missed. Candidates are processed rarest shared run first, since a rare run indicates a real
    overlap. Frequent runs are not dropped: their candidates are processed last, and only if part of the run remains. A
    document too short for a minimal run is paired with the first document containing all its lines consecutively.

    The input text is split on line feeds and its lines are compared by 64-bit hash. Earlier means a lower `doc_id`, so
    rows with the same id are not deduplicated against each other. Blank lines are removed only as part of a block. Null
    and empty texts are unchanged, a later exact duplicate becomes empty, and empty input produces empty output.

    A candidate with more than `long_partner_lines` lines is not replicated to the shorter documents it overlaps. They
    are shuffled to it instead, and only the shared runs are extracted. This affects performance, never the result.
    """
    min_chars = max(1, min_block_chars)
    lines = split(text_or_empty(), "\n")
    hashes = transform(lines, lambda line: xxhash64(line)).alias("lines")
    char_counts = transform(
        lines, lambda line: length(btrim(line, lit(" \t\v\f\r")))
    ).alias("chars")
    hashed_docs = materialize(
        docs.select(*doc_key_exprs(), hashes, char_counts).dropDuplicates(
            DOC_KEY_COLUMNS
        )
    )

    keep_masks = (
        hashed_docs.withColumn("holders", lit(0))
        .unionByName(
            _with_candidate_lines(hashed_docs, long_partner_lines, min_chars),
            allowMissingColumns=True,
        )
        .repartition(*DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS, "holders", "first")
        .drop("holders", "first")
        .mapInArrow(
            partial(_compute_keep_masks, min_chars=min_chars),
            from_arrow_schema(_KEEP_MASK_SCHEMA),
        )
    )
    joined = (
        nest_row(docs, *doc_key_exprs())
        .join(materialize(keep_masks), DOC_KEY_COLUMNS, "left")
        .withColumn("text", col("row.text"))
    )
    deduped_text = array_join(
        F.filter(lines, lambda _, line_no: col("stays")[line_no]), "\n"
    )
    n_removed = array_size(array_remove("stays", True))
    return unnest_row(
        joined,
        text=when(col("stays").isNull(), col("text")).otherwise(deduped_text),
        n_lines_removed=coalesce(n_removed, lit(0)).cast("bigint"),
    )


def patience_diff(left: Sequence[int], right: Sequence[int]) -> list[Match]:
    """Return the index pairs of a common subsequence in ascending order.

    The anchors are the longest sequence of lines that occur exactly once on each side and in the same order. Gaps
    between anchors are aligned the same way. A gap with no unique common line is anchored on first occurrences.
    """
    matches: list[Match] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        left_positions, right_positions = _positions(left, range(i, i_end)), _positions(
            right, range(j, j_end)
        )
        common = [line for line in left_positions if line in right_positions]
        unique = [
            line
            for line in common
            if len(left_positions[line]) == len(right_positions[line]) == 1
        ]
        anchors = _longest_increasing_subsequence(
            [
                (left_positions[line][0], right_positions[line][0])
                for line in unique or common
            ]
        )
        for (a, b), (a_limit, b_limit) in pairwise([*anchors, (i_end, j_end)]):
            a_end, b_end = a, b
            while a_end < a_limit and b_end < b_limit and left[a_end] == right[b_end]:
                a_end, b_end = a_end + 1, b_end + 1
            while a > i and b > j and left[a - 1] == right[b - 1]:
                a, b = a - 1, b - 1
            matches += zip(range(a, a_end), range(b, b_end))
            if i < a and j < b:
                gaps.append((i, a, j, b))
            i, j = a_end, b_end
        if anchors and i < i_end and j < j_end:
            gaps.append((i, i_end, j, j_end))
    return sorted(matches)


def _overlapping_pairs(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Pair each document with the `first` document containing each of its runs.

    `evidence` lists the line ranges of the pair's runs, and `holders` is the occurrence count of the rarest one.
    """
    short_docs = hashed_docs.where(
        aggregate("chars", lit(0), lambda acc, x: acc + x).between(1, min_chars - 1)
    )
    short_sizes = np.array(
        sorted(
            size for (size,) in short_docs.select(F.size("chars")).distinct().collect()
        ),
        np.int64,
    )
    emit_postings = partial(
        _emit_run_hashes, min_chars=min_chars, short_sizes=short_sizes
    )
    postings = hashed_docs.mapInArrow(emit_postings, from_arrow_schema(_RUNS_SCHEMA))
    first_doc = F.min(struct(*DOC_KEY_COLUMNS, "n_lines")).alias("first")
    run_stats = postings.groupBy("run").agg(count("*").alias("holders"), first_doc)
    return (
        postings.where("may_go")
        .join(materialize(run_stats.where(col("holders") > 1)), "run")
        .where(col("first.place") < col("place"))
        .groupBy(*DOC_KEY_COLUMNS, "n_lines", "first")
        .agg(
            F.min("holders").alias("holders"),
            collect_list(array("start", "end")).alias("evidence"),
        )
    )


def _emit_run_hashes(
    batches: Batches, min_chars: int, short_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the line range and hash of each minimal run, and of each run that could match a whole short document."""
    for batch in rebatch_by_size(batches, "lines", _LINES_PER_BATCH):
        lines, char_counts = (
            batch[name].flatten().to_numpy() for name in ("lines", "chars")
        )
        offsets = sizes_to_offsets(value_lengths(batch["lines"]))
        runs = _shortest_runs(char_counts, offsets, min_chars), _runs_below_min_chars(
            char_counts, offsets, min_chars, short_sizes
        )
        starts, ends = map(np.concatenate, zip(*runs))
        row_indices, char_offsets = offsets_to_row_indices(offsets)[
            starts
        ], sizes_to_offsets(char_counts)
        n_lines = np.diff(offsets)[row_indices]
        columns = {
            **{name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS},
            "n_lines": n_lines,
            "start": starts - offsets[row_indices],
            "end": ends - offsets[row_indices],
            "run": _run_hashes(lines, starts, ends),
            "may_go": (char_offsets[ends] - char_offsets[starts] >= min_chars)
            | (ends - starts == n_lines),
        }
        yield pa.record_batch(columns, schema=_RUNS_SCHEMA)


def _shortest_runs(
    char_counts: np.ndarray, offsets: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the minimal runs of at least `min_chars` characters that start or end at each line.

    Both directions are needed to cover a block, because runs starting at its last few lines extend past its end.
    """
    line_numbers = np.arange(len(char_counts))
    row_indices = offsets_to_row_indices(offsets)
    char_offsets = sizes_to_offsets(char_counts)
    ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, side="right") - 1
    )
    forward = ends <= offsets[row_indices + 1]
    backward = (starts >= offsets[row_indices]) & (ends[starts] != line_numbers + 1)
    return np.append(line_numbers[forward], starts[backward]), np.append(
        ends[forward], line_numbers[backward] + 1
    )


def _runs_below_min_chars(
    char_counts: np.ndarray, offsets: np.ndarray, min_chars: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of non-blank runs under `min_chars` whose line count is in `sizes` (sorted ascending)."""
    line_numbers = np.arange(len(char_counts))
    row_indices = offsets_to_row_indices(offsets)
    char_offsets = sizes_to_offsets(char_counts)
    min_ends = np.searchsorted(char_offsets, char_offsets[:-1] + 1)
    max_ends = np.minimum(
        np.searchsorted(char_offsets, char_offsets[:-1] + min_chars) - 1,
        offsets[row_indices + 1],
    )
    min_size_indices = np.searchsorted(sizes, min_ends - line_numbers)
    run_counts = np.maximum(
        np.searchsorted(sizes, max_ends - line_numbers, side="right")
        - min_size_indices,
        0,
    )
    starts = np.repeat(line_numbers, run_counts)
    return starts, starts + sizes[concat_ranges(min_size_indices, run_counts)]


def _run_hashes(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each line range's polynomial hash plus its length. Prefix sums make this O(1) per range."""
    powers, inverses = (
        np.full(len(lines), pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(lines.view(np.uint64) * powers))
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]).view(
        np.int64
    ) + (ends - starts)


def _with_candidate_lines(
    hashed_docs: DataFrame, long_lines: int, min_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return overlapping pairs with the candidate's `lines`, reduced to the shared runs for long candidates."""
    pairs = materialize(_overlapping_pairs(hashed_docs, min_chars))
    candidates = hashed_docs.select(
        struct(*DOC_KEY_COLUMNS, F.size("lines").alias("n_lines")).alias("first"),
        "lines",
    )
    is_long = col("first.n_lines") > long_lines
    needs_excerpt = is_long & (col("first.n_lines") > col("n_lines"))

    # Salt the key to spread a long candidate's pairs across tasks, replicating its lines once per salt value.
    salted_pairs = pairs.where(needs_excerpt).withColumn(
        "salt", pmod(xxhash64(*DOC_KEY_COLUMNS), shuffle_partitions(pairs))
    )
    salted_candidates = (
        salted_pairs.select("first", "salt")
        .distinct()
        .join(candidates.where(is_long), "first")
    )
    excerpts = (
        salted_candidates.withColumn("holders", lit(0))
        .unionByName(
            salted_pairs.join(hashed_docs, DOC_KEY_COLUMNS), allowMissingColumns=True
        )
        .repartition("first", "salt")
        .sortWithinPartitions("first", "salt", "holders")
        .mapInArrow(_extract_shared_runs, from_arrow_schema(_CANDIDATES_SCHEMA))
    )
    return (
        pairs.where(~needs_excerpt)
        .join(candidates, "first")
        .select(_CANDIDATES_SCHEMA.names)
        .union(excerpts)
    )


def _extract_shared_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract the runs a candidate shares with each paired document. Each group must start with the candidate's row."""

    def generate_excerpts() -> Iterator[dict]:
        for _, group in groupby(_as_rows(batches), itemgetter("first", "salt")):
            candidate_lines = next(group)["lines"]
            candidate_positions = _positions(candidate_lines)
            for pair in group:
                yield pair | {
                    "lines": _CandidateLineFilter(
                        pair["lines"], pair["chars"]
                    ).shared_runs(candidate_lines, candidate_positions)
                }

    return _as_batches(generate_excerpts(), _CANDIDATES_SCHEMA, "lines")


def _compute_keep_masks(batches: Batches, min_chars: int) -> Iterator[pa.RecordBatch]:
    """Compute a per-line keep mask for each document, omitting documents with no lines to remove.

    Each group must start with the document's row, followed by its candidates.
    """

    def generate_masks() -> Iterator[dict]:
        for (place, variant), group in groupby(
            _as_rows(batches), itemgetter(*DOC_KEY_COLUMNS)
        ):
            document = next(group)
            keep_mask = _line_keep_mask(
                document["lines"], document["chars"], group, min_chars
            )
            if not all(keep_mask):
                yield {"place": place, "variant": variant, "stays": keep_mask}

    return _as_batches(generate_masks(), _KEEP_MASK_SCHEMA, "stays")


def _as_rows(batches: Batches) -> Iterator[dict]:
    return (
        row for batch in rebatch_by_size(batches, "lines") for row in batch.to_pylist()
    )


def _as_batches(
    rows: Iterable[dict], schema: pa.Schema, line_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches bounded by line count. `line_col` names a column with one entry per line."""
    buffer, n_lines = [], 0
    for row in rows:
        buffer.append(row)
        n_lines += len(row[line_col])
        if n_lines >= _LINES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_lines = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


class _CandidateLineFilter:
    """Filters a candidate's lines to those that can form a common block with this document."""

    def __init__(self, lines: list[int], char_counts: list[int]) -> None:
        self._filled = set(compress(lines, char_counts))
        self._neighbours = set(pairwise(lines))

    def shared_runs(
        self, candidate_lines: list[int], candidate_positions: Mapping[int, list[int]]
    ) -> list[int | None]:
        """Return the candidate's distinct maximal non-blank runs whose adjacent lines are adjacent in this document.

        Each run is terminated by None. The cost depends on the number of shared lines, not on the length of
        `candidate_lines`. The filter is idempotent.
        """
        runs, end = [], 0
        for line_no in sorted(
            pos
            for line in candidate_positions.keys() & self._filled
            for pos in candidate_positions[line]
        ):
            if line_no < end:
                continue
            start, end = line_no, line_no + 1
            while (
                start
                and (candidate_lines[start - 1], candidate_lines[start])
                in self._neighbours
            ):
                start -= 1
            while (
                end < len(candidate_lines)
                and (candidate_lines[end - 1], candidate_lines[end]) in self._neighbours
            ):
                end += 1
            runs.append((*candidate_lines[start:end], None))
        return [line for run in dict.fromkeys(runs) for line in run]


def _line_keep_mask(
    lines: list[int],
    char_counts: list[int],
    candidates: Iterable[Mapping],
    min_chars: int,
) -> list[bool]:
    keep_mask = [True] * len(lines)
    doc_positions = _positions(lines)
    line_filter = _CandidateLineFilter(lines, char_counts)

    for candidate in candidates:
        evidence = _covered_line_numbers(candidate["evidence"])
        if not any(keep_mask[line_no] for line_no in evidence):
            continue
        candidate_lines = line_filter.shared_runs(
            candidate["lines"], _positions(candidate["lines"])
        )
        # Lines missing from the candidate cannot align, so filter them out first. Already removed lines are included.
        shared_positions = sorted(
            line_no
            for line in set(candidate_lines)
            for line_no in doc_positions.get(line, ())
        )
        matches = [
            (shared_positions[i], j)
            for i, j in patience_diff(
                [lines[line_no] for line_no in shared_positions], candidate_lines
            )
        ]
        blocks = [
            block
            for block in _common_blocks(matches)
            if sum(char_counts[line_no] for line_no in block) >= min_chars
        ]
        # The hash matches in `evidence` cover what one alignment misses: moved or repeated blocks and short documents.
        for line_no in chain(*blocks, evidence):
            keep_mask[line_no] = False
    return keep_mask


def _common_blocks(matches: list[Match]) -> list[list[int]]:
    """Return the left-side line numbers of each run of matches that is contiguous on both sides."""
    blocks: list[list[int]] = []
    for previous, (i, j) in pairwise([None, *matches]):
        if previous != (i - 1, j - 1):
            blocks.append([])
        blocks[-1].append(i)
    return blocks


def _covered_line_numbers(line_ranges: Iterable[Sequence[int]]) -> list[int]:
    """Return the distinct line numbers covered by possibly overlapping ranges."""
    line_numbers: list[int] = []
    for start, end in sorted(line_ranges):
        line_numbers += range(
            max(start, line_numbers[-1] + 1) if line_numbers else start, end
        )
    return line_numbers


def _positions(
    lines: Sequence[int], line_numbers: range | None = None
) -> dict[int, list[int]]:
    positions = defaultdict(list)
    for line_no in range(len(lines)) if line_numbers is None else line_numbers:
        positions[lines[line_no]].append(line_no)
    return positions


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches with increasing right indices, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=itemgetter(1))
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]
