"""Stretches of a text that repeat the same words over and over.

A run is a longest possible stretch of words in which words one period apart
are identical.  Periods of a few words are found by comparing the words at each
distance.  Longer ones are found scale by scale: n-grams that have the smallest
hash of their surroundings recur one period later inside a run, because their
surroundings do.  Each pair of such n-grams is then extended word by word, so
hashes only say where to look and never decide what a run is.

Many texts are searched at once, one after another in a single array, with a
number between them that occurs nowhere else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Periods, in words, up to which words are compared at every distance.  Must be a power of two.
SHORT_PERIODS = 16
#: A run has at least so many words and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Words searched together.
ARRAY_WORDS = 1 << 20

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of all stretches with periods up to SHORT_PERIODS."""
    for period in range(1, min(SHORT_PERIODS, len(words) - 1) + 1):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same):
            last = np.append(np.flatnonzero(np.diff(same) > 1), len(same) - 1)
            first = np.append(0, last[:-1] + 1)
            long = last - first + 1 + period >= max(LEAST_WORDS, LEAST_REPEATS * period)
            for start, end in zip(same[first[long]], same[last[long]] + 1 + period):
                yield int(start), int(end), period


def recurring_minima(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of next equal n-grams among those with the smallest hash of any ``window`` neighbours."""
    places = np.arange(len(grams), dtype=np.uint64)
    bits = np.uint64(max(len(grams) - 1, 1).bit_length())
    least, size = grams >> bits << bits | places, 1  # the place tells equal hashes apart: the first one counts
    while size < window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    found = (least & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    found = found[np.append(True, np.diff(found) != 0)]
    found = found[np.argsort(grams[found], kind="stable")]
    equal = grams[found[1:]] == grams[found[:-1]]
    return found[:-1][equal], found[1:][equal]


def _same_words(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal those a period later."""
    size, total = 32, 0
    while True:
        if step > 0:
            later = words[at + total + period:at + total + period + size]
            differ = np.flatnonzero(words[at + total:at + total + len(later)] != later)
        else:
            high = at - total + 1
            low = max(high - size, 0)
            later = words[low + period:high + period][::-1]
            differ = np.flatnonzero(words[low:high][::-1] != later)
        if len(differ) or len(later) < size:
            return total + int(differ[0] if len(differ) else len(later))
        total, size = total + size, size * 2


def long_runs(words: np.ndarray, longest_text: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of all stretches with periods above SHORT_PERIODS.

    At each scale n-grams of ``size`` words find the periods from half that
    size up to it: an n-gram at least as long as the period cannot recur any
    earlier inside the run.
    """
    grams, size = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while LEAST_REPEATS * size < longest_text:
        grams = (grams[:-size] ^ grams[:-size] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + grams[size:]
        grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
        size *= 2
        if size <= SHORT_PERIODS:
            continue
        first, second = recurring_minima(grams, size // 2)
        periods = second - first
        fits = (periods > size // 2) & (periods <= size)
        seeds = np.stack([periods[fits], first[fits]], 1)
        known, end = 0, 0
        for period, at in seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))].tolist():
            if period == known and at < end:
                continue
            start = at - _same_words(words, at - 1, period, -1) if at else 0
            known, end = period, at + _same_words(words, at, period, 1)
            if end + period - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                yield start, end + period, period


def find_runs(words: np.ndarray, longest_text: int) -> np.ndarray:
    """All runs as rows of start, length and smallest period, by start and then period."""
    period_of: dict[tuple[int, int], int] = {}
    for find in (short_runs(words), long_runs(words, longest_text)):
        for start, end, period in find:  # a multiple of the period gives the same stretch again
            period_of[start, end] = min(period, period_of.get((start, end), period))
    found = sorted((start, period, end - start) for (start, end), period in period_of.items())
    return np.array(found, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def find_repetitions(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every whole text, and the text with each run cut to one period.

    Words are separated by ASCII white space.  Returns one row per input row:
    ``doc_id``, ``runs`` (array of ``start``, ``length`` and ``period``, all in
    words) and ``collapsed`` (the words left, joined by single spaces).  A null
    or empty text has no runs and collapses to an empty one; other columns are
    ignored.
    """
    def search(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
        number: dict[bytes, int] = defaultdict(count(len(texts)).__next__)
        words = np.concatenate([np.fromiter((*map(number.__getitem__, text), i), np.int64, len(text) + 1)
                                for i, text in enumerate(texts)])  # text i ends with the number i
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        runs = find_runs(words, max(map(len, texts)))
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
        repeated = np.cumsum(cover) > 0
        of_text = np.searchsorted(runs[:, 0], starts)
        for i, text in enumerate(texts):
            own = runs[of_text[i]:of_text[i + 1]] - [starts[i], 0, 0]
            left = text
            if len(own):
                left = [text[at] for at in np.flatnonzero(~repeated[starts[i]:starts[i] + len(text)])]
            yield [dict(zip(("start", "length", "period"), run)) for run in own.tolist()], b" ".join(left)

    def find(batches):
        for batch in batches:
            group, size, first = [], 0, 0
            for at, text in enumerate(batch["text"]):
                group.append((text.as_py() or "").encode("utf-8", "replace").split())
                size += len(group[-1])
                if size >= ARRAY_WORDS or at == len(batch) - 1:
                    runs, left = zip(*search(group))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][first:at + 1], pa.array(runs, RUN_TYPE),
                         pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
                    group, size, first = [], 0, at + 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
