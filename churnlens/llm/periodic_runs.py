"""Stretches of text that repeat themselves word by word, as when a crawler or model gets stuck.

A run has a period: each of its words equals the one a period later, and it holds two
periods at least. So each of its words stands in it twice or more. Words that occur once
in a segment of text can't belong to any run; they split the segment, and the parts are split
again until nothing changes. Ordinary prose dissolves within a few steps. Only the
segments that survive are scanned for equal words at each lag.

A run of period q covers a place whose number is a multiple of q, and the place q later. So
for each lag q only every q-th place is compared, and matches are extended to both sides by
comparing blocks of doubling length. The scan takes about n log n steps for n words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlens.llm.columns import id_and_text, text_slices

#: Text handled at once; its words take about ten times as much memory.
SLICE_BYTES = 8 << 20
#: Pairs of places compared at once.
PAIRS = 1 << 21
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def surviving_places(codes: np.ndarray, segment: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words left after splitting at rare words, and the segment that each is in.

    ``codes`` numbers the words; ``segment`` has ascending numbers of the texts they are in.
    """
    places = np.arange(len(codes))
    stable, found, names = [], [], 0
    while len(places):
        new = np.ones(len(places), dtype=bool)
        new[1:] = (np.diff(places) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(new) - 1
        long_enough = (np.bincount(segment) >= min_words)[segment]
        places, segment = places[long_enough], segment[long_enough]
        if not len(places):
            break
        words = codes[places]
        _, which, times = np.unique(segment * (int(codes.max()) + 1) + words, return_inverse=True, return_counts=True)
        kept = times[which] > 1
        split = np.zeros(segment[-1] + 1, dtype=bool)
        split[segment[~kept]] = True
        done = ~split[segment]
        stable.append(places[done])
        found.append(segment[done] + names)
        names += int(segment[-1]) + 1
        going_on = kept & ~done
        places, segment = places[going_on], segment[going_on]
    if not stable:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, segment = np.concatenate(stable), np.concatenate(found)
    order = np.argsort(places)
    return places[order], segment[order]


class Blocks:
    """Numbers for all blocks of 1, 2, 4 and more words, equal for equal blocks."""

    def __init__(self, codes: np.ndarray, longest: int):
        numbers = np.unique(codes, return_inverse=True)[1].astype(np.int64)
        self.size, self.levels = len(codes), [numbers]
        width = 1
        while 2 * width <= longest:
            pairs = numbers[:-width] * (int(numbers.max()) + 1) + numbers[width:]
            different, numbers = np.unique(pairs, return_inverse=True)
            if len(different) == len(pairs):
                break
            self.levels.append(numbers.astype(np.int64))
            width *= 2

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words are equal from places ``a`` and ``b`` (a < b) on, or just before them."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.levels))):
            width, numbers = 1 << level, self.levels[level]
            x, y = (a + length, b + length) if forward else (a - length - width, b - length - width)
            inside = (y < len(numbers)) & (x >= 0)
            equal = np.zeros(len(a), dtype=bool)
            equal[inside] = numbers[x[inside]] == numbers[y[inside]]
            length[equal] += width
        return length


def lag_scan(codes: np.ndarray, longest: int, min_words: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start and period; none is longer than ``longest``."""
    size, found = len(codes), []
    blocks = Blocks(codes, longest)
    lags = np.arange(1, longest // 2 + 1)
    lags = lags[lags < size]
    pairs = np.cumsum((size - lags - 1) // lags + 1)
    # For each place a run found so far that covers it with four periods or more.
    known_period, known_end = np.ones(size, np.int64), np.zeros(size, np.int64)
    first = 0
    while first < len(lags):
        before = pairs[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(pairs, before + PAIRS, side="right")))
        some = lags[first:last]
        counts = (size - some - 1) // some + 1
        lag = np.repeat(some, counts)
        place = (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)) * lag
        # Multiples of a known period only give the same stretch again.
        fresh = (codes[place] == codes[place + lag]) & ((place + lag >= known_end[place]) | (lag % known_period[place] > 0))
        place, lag = place[fresh], lag[fresh]
        start = place - blocks.common(place, place + lag, forward=False)
        length = place + lag + blocks.common(place, place + lag, forward=True) - start
        run = length >= np.maximum(min_words, 2 * lag)
        found.append(_smallest_periods(np.column_stack([start, length, lag])[run]))
        for begin, words, period in found[-1][found[-1][:, 1] >= 4 * found[-1][:, 2]].tolist():
            known_period[begin:begin + words], known_end[begin:begin + words] = period, begin + words
        first = last
    if not found:
        return np.empty((0, 3), np.int64)
    rows = _smallest_periods(np.concatenate(found))
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _smallest_periods(rows: np.ndarray) -> np.ndarray:
    """Each stretch ``(start, length)`` once; multiples of its period find it too."""
    rows = np.unique(rows, axis=0)
    again = np.zeros(len(rows), dtype=bool)
    again[1:] = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
    return rows[~again]


def find_runs(texts: list[list[bytes]], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of several texts, given as words: the number of the text, and ``(start, length, period)``."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    number = count().__next__
    codes = np.empty(int(sizes.sum()), np.int64)
    starts = np.cumsum(sizes) - sizes
    for words, start in zip(texts, starts.tolist(), strict=True):
        # Each text has numbers of its own, so that equal words of two texts differ.
        codes[start:start + len(words)] = np.fromiter(map(defaultdict(number).__getitem__, words), np.int64, len(words))
    places, segment = surviving_places(codes, np.repeat(np.arange(len(texts)), sizes), min_words)
    if not len(places):
        return np.empty(0, np.int64), np.empty((0, 3), np.int64)
    # Segments follow each other with a word between them that occurs nowhere else.
    _, firsts, lengths = np.unique(segment, return_index=True, return_counts=True)
    order = np.sort(firsts)
    cuts = order[1:]
    joined = np.insert(codes[places], cuts, int(codes.max()) + 1 + np.arange(len(cuts)))
    at = np.insert(places, cuts, -1)
    runs = lag_scan(joined, int(lengths.max()), min_words)
    start = at[runs[:, 0]]
    text = np.searchsorted(starts, start, side="right") - 1
    return text, np.column_stack([start - starts[text], runs[:, 1:]])


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat the first period of a run."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(change) == 0).tolist())
    return b" ".join(words)


def collapse_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, text)``: the periodic runs of every whole text, and the text with one period of each.

    Words are separated by ASCII white space. A run has ``min_words`` words and two periods
    at least, and can't be extended; ``start`` counts the words before it. Runs are sorted by
    start and period and may overlap. In ``text`` the words left are joined by single spaces.
    Null texts count as empty and have no runs. Each row is handled by itself, so repeated
    rows and null ids come out as they went in.
    """
    source = id_and_text(docs, id_col, text_col)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                texts = [t.as_buffer().to_pybytes().split() for t in part.column("text")]
                owner, runs = find_runs(texts, min_words)
                ends = np.searchsorted(owner, np.arange(len(texts) + 1))
                rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
                left = [_collapsed(words, runs[a:b]) for words, a, b in zip(texts, ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
                     pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return source.mapInArrow(collapse, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, text string")
