"""Suffix arrays with common-prefix lengths by induced sorting, for texts that need not fit in memory.

The order of the suffixes at local minima, the stars, is found by recursion on a shorter text (Nong, Zhang and Chan,
2009). Two sweeps through a priority queue then induce all others from them, and each tuple in the queue carries the
length of the prefix that it shares with its predecessor (Fischer, 2011; Bingmann, Fischer and Osipov, 2013).
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import IO, NamedTuple

import numpy as np

# A suffix is larger or smaller than the one after it, or it is the end of the text.
_LARGER, _SMALLER, _END = 0, 1, 2

# The most suffixes that one array operation handles.
_CHUNK_BITS = 14
_CHUNK_SIZE = 1 << _CHUNK_BITS
_WAVES_PER_BATCH = 512

_TUPLE = np.dtype([("rank", np.int64), ("position", np.int64), ("common", np.int16)])


class SuffixArray(NamedTuple):
    """Suffixes in order, and the length of the prefix that each has in `common` with the one before it."""

    positions: np.ndarray
    common: np.ndarray


@dataclass(frozen=True)
class SpillWorkspace:
    """Keeps arrays and queues of more than `memory_items` in nameless files in `spill_dir`, which end with them."""

    memory_items: int = 1 << 22
    spill_dir: str | None = None

    def fitting(self, size: int) -> int:
        """How many of `size` items stay in memory: all of them if there is no folder to spill to."""
        return size if self.spill_dir is None else min(size, self.memory_items)

    def file(self) -> IO[bytes]:
        """A new empty file."""
        return tempfile.TemporaryFile(dir=self.spill_dir)

    def zeros(self, size: int, dtype: type = np.int64) -> np.ndarray:
        """A new array, mapped from a file if it is too large."""
        if self.fitting(size) == size:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SuffixQueue:
    """A priority queue for `size` suffix tuples, whose priority is their final rank.

    The page of ranks at the head is an array in memory. Tuples of later pages are appended to one file each, which is
    read once, when the head gets there.
    """

    def __init__(self, size: int, space: SpillWorkspace) -> None:
        self.head = 0
        self._size = size
        self._page = space.fitting(size)
        self._files: dict[int, IO[bytes]] = defaultdict(space.file)
        self._turn_page()

    def __bool__(self) -> bool:
        return self.head < self._size

    def push(
        self, ranks: np.ndarray, positions: np.ndarray, common: np.ndarray
    ) -> None:
        """Add tuples that rank at or after the head."""
        if self._page < self._size:
            pages = ranks // self._page
            here = pages == self._start // self._page
            tuples = np.rec.fromarrays([ranks, positions, common], dtype=_TUPLE)
            for page in np.unique(pages[~here]).tolist():
                self._files[page].write(tuples[pages == page].tobytes())
            ranks = ranks[here]
            positions = positions[here]
            common = common[here]
        slots = ranks - self._start
        self._positions[slots], self._common[slots] = positions, common

    def pop(self, at_most: int) -> SuffixArray:
        """The tuples at the head, as far as no rank among them is still to come."""
        if self.head == self._start + self._page:
            self._turn_page()
        first = self.head - self._start
        ahead = self._positions[first : first + min(at_most, self._size - self.head)]
        ready = int((ahead < 0).argmax()) or len(ahead)
        self.head += ready
        return SuffixArray(ahead[:ready], self._common[first : first + ready])

    def _turn_page(self) -> None:
        self._start = self.head
        self._positions, self._common = np.full(self._page, -1), np.zeros(
            self._page, np.int16
        )
        if file := self._files.pop(self._start // self._page, None):
            with file:
                file.seek(0)
                tuples = np.frombuffer(file.read(), _TUPLE)
            self.push(tuples["rank"], tuples["position"], tuples["common"])


def sort_suffixes(
    text: np.ndarray,
    alphabet: int,
    limit: int,
    space: SpillWorkspace = SpillWorkspace(),
) -> SuffixArray:
    """All suffixes of a text of symbols below `alphabet`, which ends in its only 0. Common lengths stop at `limit`."""
    if not 0 < limit < np.iinfo(np.int16).max - 1:
        raise ValueError("Common prefixes are measured from 1 to 32765 symbols.")
    level = _RecursionLevel(text, alphabet, limit, space)
    names, distinct = level.name_stars()
    if distinct < len(names):
        reduced = sort_suffixes(names, distinct, limit, space)
    else:
        reduced = SuffixArray(
            space.zeros(len(names)), space.zeros(len(names), np.int16)
        )
        for part in chunk_slices(len(names)):
            reduced.positions[names[part]] = np.arange(part.start, part.stop)
    return level.induce(level.sorted_stars(reduced), with_common=True)


def chunk_slices(size: int) -> list[slice]:
    """Slices that cover an array in pieces which fit the processor's cache."""
    return [
        slice(start, min(start + _CHUNK_SIZE, size))
        for start in range(0, size, _CHUNK_SIZE)
    ]


class _RecursionLevel:
    """One level of the recursion: a text, the kind of each suffix and the stars."""

    def __init__(
        self, text: np.ndarray, alphabet: int, limit: int, space: SpillWorkspace
    ) -> None:
        self._text = text
        self._alphabet = alphabet
        self._limit = limit
        self._space = space
        self._classify()
        self._counts = {kind: space.zeros(alphabet) for kind in (_LARGER, _SMALLER)}
        self._star_counts = space.zeros(alphabet)
        stars = space.zeros(len(text) // 2 + 1)
        found = 0
        for part in chunk_slices(len(text)):
            kinds = self._kinds[part]
            for kind, counts in self._counts.items():
                np.add.at(counts, text[part], (kinds == kind).astype(np.int64))
            after_larger = np.append(self._kinds[part.start - 1], kinds[:-1]) == _LARGER
            here = (
                np.flatnonzero((kinds == _SMALLER) & after_larger | (kinds == _END))
                + part.start
            )
            np.add.at(self._star_counts, text[here], 1)
            stars[found : found + len(here)] = here
            found += len(here)
        self._stars = stars[:found]

    def name_stars(self) -> tuple[np.ndarray, int]:
        """The rank of each star's substring up to the next star among the distinct ones, and how many there are."""
        stars = self._stars
        parts = chunk_slices(len(self._stars))
        # No two stars are adjacent, so half a position is enough to find one's number.
        numbers = self._space.zeros(len(self._text) // 2 + 1)
        for part in parts:
            numbers[stars[part] >> 1] = np.arange(part.start, part.stop)
        seeds = (
            SuffixArray(stars[part], np.zeros(part.stop - part.start, np.int16))
            for part in parts
        )
        by_substring = self.induce(seeds, with_common=False).positions[1:]

        names = self._space.zeros(len(stars))
        name = 0
        previous = len(stars) - 1
        for part in chunk_slices(len(by_substring)):
            own = numbers[by_substring[part] >> 1]
            own = np.append(previous, own[stars[own] == by_substring[part]])
            starts = stars[own]
            lengths = stars.take(own + 1, mode="clip") - starts + 1
            reach = lengths[1:] * (lengths[1:] == lengths[:-1])
            names[own[1:]] = name + np.cumsum(
                self._compare(starts[1:], starts[:-1], reach) < lengths[1:]
            )
            name, previous = int(names[own[-1]]), own[-1]
        return names, name + 1

    def sorted_stars(self, reduced: SuffixArray) -> Iterator[SuffixArray]:
        """The stars in the order of the reduced text's suffixes, with common names turned into common symbols."""
        yield SuffixArray(self._stars[-1:], np.zeros(1, np.int16))
        for part in chunk_slices(len(self._stars) - 1):
            own = reduced.positions[1:][part]
            before = reduced.positions[part]
            shared = reduced.common[1:][part]
            starts = self._stars[own]
            differing = self._stars[own + shared]
            rest = self._compare(
                differing,
                self._stars[before + shared],
                self._limit - (differing - starts),
            )
            yield SuffixArray(
                starts, np.minimum(differing - starts + rest, self._limit)
            )

    def induce(self, stars: Iterable[SuffixArray], with_common: bool) -> SuffixArray:
        """Sweep up from the stars to sort the larger suffixes, then down from those to sort the smaller ones."""

        def without_stars(batches: Iterable[SuffixArray]) -> Iterator[SuffixArray]:
            for positions, common in batches:
                (keep,) = (self._kinds.take(positions) != _SMALLER).nonzero()
                yield SuffixArray(positions[keep], common[keep])

        upwards = self._sweep(_LARGER, stars, with_common)
        larger = self._reversed(
            without_stars(upwards), int(self._counts[_LARGER].sum()) + 1
        )
        seeds = (
            SuffixArray(larger.positions[part], larger.common[part])
            for part in chunk_slices(len(larger.positions))
        )
        return self._reversed(
            self._sweep(_SMALLER, seeds, with_common), len(self._text)
        )

    def _sweep(
        self, kind: int, seeds: Iterable[SuffixArray], with_common: bool
    ) -> Iterator[SuffixArray]:
        """Pop suffixes in order, and for each push the one that starts a symbol earlier, if it is of this kind."""
        queue, next_rank = self._seeded_queue(kind, seeds)
        history = (
            _LcpTracker(self._alphabet, self._limit, self._space)
            if with_common
            else None
        )
        previous, induced_until = -1, 0
        while queue:
            done = max(0, induced_until - queue.head)
            popped = queue.pop(done or _CHUNK_SIZE)
            earlier = popped.positions[done:] - 1
            (sources,) = (self._kinds.take(earlier) == kind).nonzero()
            claim = _assign_ranks(next_rank, self._text.take(earlier[sources]))
            sources = sources[claim.order]
            if history:
                self._mend_seams(popped, previous)
                previous = popped.positions[-1]
            common = (
                history.induced(popped.common, sources, claim)
                if history
                else popped.common[: len(sources)]
            )
            wave = SuffixArray(earlier[sources], common)
            queue.push(claim.ranks, *wave)

            if (
                len(claim.symbols) == 1
                and len(sources) == len(popped.positions)
                and claim.ranks[0] == queue.head
            ):
                ahead = self._further_waves(wave, claim.symbols[0])
                queue.push(
                    claim.ranks[-1] + 1 + np.arange(len(ahead.positions)), *ahead
                )
                next_rank[claim.symbols] += len(ahead.positions)
                induced_until = queue.head + len(ahead.positions)
                if history:
                    history.last_source[claim.symbols] = induced_until
            yield popped

    def _seeded_queue(
        self, kind: int, seeds: Iterable[SuffixArray]
    ) -> tuple[SuffixQueue, np.ndarray]:
        """A queue that holds the seeds, and each symbol's first rank. Its induced suffixes rank before its seeds."""
        direction = slice(None, None, 1 if kind == _LARGER else -1)
        seed_counts = self._star_counts if kind == _LARGER else self._counts[_LARGER]
        next_seed = self._space.zeros(self._alphabet)
        next_induced = self._space.zeros(self._alphabet)
        sizes = np.add(self._counts[kind], seed_counts, out=next_seed)
        sizes[0] = 1
        np.cumsum(sizes[direction], out=next_induced[direction])
        queue = SuffixQueue(int(next_induced[direction][-1]), self._space)
        next_induced -= sizes
        np.add(next_induced, self._counts[kind], out=next_seed)
        for positions, common in seeds:
            claim = _assign_ranks(next_seed, self._text[positions])
            queue.push(claim.ranks, positions[claim.order], common[claim.order])
        return queue, next_induced

    def _further_waves(self, wave: SuffixArray, symbol: int) -> SuffixArray:
        """Inside runs of one symbol, each wave of suffixes induces just the next. These waves come all at once."""
        back = np.arange(
            1, min(_WAVES_PER_BATCH, _CHUNK_SIZE // len(wave.positions)) + 1
        )[:, None]
        unbroken = (self._text.take(wave.positions - back, mode="wrap") == symbol).all(
            axis=1
        )
        back = back[np.logical_and.accumulate(unbroken)]
        return SuffixArray(
            (wave.positions - back).ravel(),
            np.minimum(wave.common + back, self._limit).ravel(),
        )

    def _mend_seams(self, popped: SuffixArray, previous: int) -> None:
        """A larger and a smaller suffix with the same first symbol agree for the shorter run of that symbol."""
        (firsts,) = (popped.common == 0).nonzero()
        own = popped.positions[firsts]
        before = np.where(firsts, popped.positions[firsts - 1], previous)
        same_symbol = (self._text[own] == self._text[before]) & (before >= 0)
        popped.common[firsts] = (
            np.minimum(self._runs[own], self._runs[before]) * same_symbol
        )

    def _reversed(self, batches: Iterable[SuffixArray], size: int) -> SuffixArray:
        positions = self._space.zeros(size)
        common = self._space.zeros(size + 1, np.int16)
        end = size
        for batch in batches:
            start = end - len(batch.positions)
            positions[start:end], common[start + 1 : end + 1], end = (
                batch.positions[::-1],
                batch.common[::-1],
                start,
            )
        return SuffixArray(positions, common[:size])

    def _classify(self) -> None:
        """Find each suffix's kind, and for how long its first symbol repeats, from the next symbol that differs."""
        size = len(self._text)
        self._kinds, self._runs = self._space.zeros(size, np.uint8), self._space.zeros(
            size, np.int16
        )
        self._kinds[-1], self._runs[-1] = _END, 1
        for part in reversed(chunk_slices(size - 1)):
            own = self._text[part]
            following = self._text[1:][part]
            places = np.arange(len(own))
            change = np.minimum.accumulate(
                np.where(own != following, places, len(own))[::-1]
            )[::-1]
            self._kinds[part] = np.append(own < following, self._kinds[part.stop])[
                change
            ]
            beyond = np.where(change < len(own), 1, self._runs[part.stop])
            self._runs[part] = np.minimum(change - places + beyond, self._limit)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, reach: np.ndarray
    ) -> np.ndarray:
        """How many symbols agree from each two different positions on, up to `reach`."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(reach > 0)
        depth = 0
        while len(active):
            active = active[
                self._text[left[active] + depth] == self._text[right[active] + depth]
            ]
            depth += 1
            lengths[active] = depth
            active = active[reach[active] > depth]
        return lengths


class _RankAssignment(NamedTuple):
    """Some suffixes put in `order` of their first symbol: their `ranks`, and the `offsets` of each of the `symbols`."""

    order: np.ndarray
    ranks: np.ndarray
    symbols: np.ndarray
    offsets: np.ndarray


def _assign_ranks(next_rank: np.ndarray, symbols: np.ndarray) -> _RankAssignment:
    """Give each suffix the next free rank of its first symbol."""
    places = np.arange(len(symbols))
    keys = np.sort(symbols.astype(np.int64) << _CHUNK_BITS | places)
    in_order = keys >> _CHUNK_BITS
    is_edge = np.ones(len(keys) + 1, bool)
    np.not_equal(in_order[1:], in_order[:-1], out=is_edge[1:-1])
    (offsets,) = is_edge.nonzero()
    distinct = in_order[offsets[:-1]]
    sizes = offsets[1:] - offsets[:-1]
    first_ranks = next_rank[distinct]
    next_rank[distinct] = first_ranks + sizes
    return _RankAssignment(
        keys & (_CHUNK_SIZE - 1),
        (first_ranks - offsets[:-1]).repeat(sizes) + places,
        distinct,
        offsets,
    )


class _LcpTracker:
    """Two suffixes induced in a row share their first symbol and the least common length between their sources.

    Since lengths are limited, it is enough to remember when each length was last popped. Time counts pops from 1.
    """

    def __init__(self, alphabet: int, limit: int, space: SpillWorkspace) -> None:
        self._limit, self._clock = limit, 1
        self._last_popped = np.zeros(limit + 1, np.int64)
        self.last_source = space.zeros(alphabet)

    def induced(
        self, popped: np.ndarray, sources: np.ndarray, claim: _RankAssignment
    ) -> np.ndarray:
        """The common lengths of the suffixes induced from `sources`, which index the lengths just `popped`."""
        least = np.empty(len(sources), np.int16)
        least[1:] = np.minimum.reduceat(
            np.concatenate([popped, popped[:1]]), sources + 1
        )[:-1]
        firsts = claim.offsets[:-1]
        last_source = self.last_source[claim.symbols]
        until_now = np.maximum.accumulate(self._last_popped).searchsorted(
            last_source, "right"
        )
        least[firsts] = np.where(
            last_source,
            np.minimum(until_now, np.minimum.accumulate(popped)[sources[firsts]]),
            -1,
        )

        self.last_source[claim.symbols] = self._clock + sources[claim.offsets[1:] - 1]
        self._last_popped[popped] = np.arange(self._clock, self._clock + len(popped))
        self._clock += len(popped)
        return np.minimum(least + 1, self._limit)
