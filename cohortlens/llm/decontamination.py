"""Benchmark passages in documents, also with other numbers, names and units.

Numbers, names and units become typed placeholders.  Windows of the resulting
templates are hashed and looked up among those of the benchmark.  Matches that
line up count if each placeholder stands for the same value wherever the
benchmark repeats it, which tells a re-parameterised question from chance.
A capital at the start of a sentence may begin a name or not, so windows with
one are hashed both ways.  Long runs of the same words count in any case.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a template window.
WINDOW = 8
#: Aligned words that make a leak; a shorter benchmark item must match as a whole.
LEAK_WORDS = 13
#: Benchmark words that one pass over the documents looks up.
BLOCK_WORDS = 1_000_000
#: Words canonicalised at once, which bounds a task's memory.
BLOCK_CHARS = 2_000_000

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
UNITS = set("mm cm m km g kg mg t ml l s ms min h hours hour minutes minute seconds second days day weeks week months "
            "month years year meters metres miles mile feet foot inches inch pounds pound ounces ounce dollars dollar "
            "euros euro cents percent degrees liters litres gallons grams kilograms kilometers kilometres mph".split())
#: Words that start sentences without being names.
STARTERS = set("a an the this that these those there here it its he she they we you i his her their our your my what "
               "which who whom whose when where why how if in on at by for from to of with without after before during "
               "while since until as and or but so then now each every all some any no not one both is are was were do "
               "does did can could will would should may might must has have had let find given suppose calculate "
               "compute determine write show prove name list explain describe choose select use".split())
WORD, NUMERIC, UNIT, CAPITAL, ENDS, STARTER = 0, 1, 2, 4, 8, 16
_STEP = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


class Words(dict):
    """Number of each distinct word, with its hash and class at that position."""

    def __init__(self):
        super().__init__()
        self.hashes: list[int] = []
        self.classes: list[int] = []

    def __missing__(self, word: str) -> int:
        bare = word.strip(".,;:!?\"'()[]*#&$%|<>-") or word
        kind = NUMERIC if NUMBER.fullmatch(bare) else UNIT if bare.lower() in UNITS else WORD
        kind |= CAPITAL * (bare[0].isupper() and not bare.isupper() and not kind)
        kind |= ENDS * (word[-1] in ".!?:\"" or not bare[0].isalnum())
        kind |= STARTER * (bare.lower() in STARTERS)
        self.hashes.append(xxhash.xxh64_intdigest(bare.lower().encode("utf-8", "surrogatepass")))
        self.classes.append(kind)
        self[word] = len(self)
        return len(self) - 1


def templates(texts: list[list[str]], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words in a row: literal hash, kind of placeholder or 0, and whether it may be a name that starts a sentence."""
    numbers = np.fromiter((words[w] for text in texts for w in text), np.int64)
    literal = _mix(np.array(words.hashes, np.uint64)[numbers] if len(numbers) else np.empty(0, np.uint64))
    kinds = np.array(words.classes, np.int64)[numbers] if len(numbers) else numbers
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    after = np.concatenate([[ENDS], kinds[:-1]])[:len(kinds)]
    after[starts[starts < len(kinds)]] = ENDS
    slot = np.where(kinds & NUMERIC, 1, 0)
    slot[(kinds & UNIT > 0) & (after & NUMERIC > 0)] = 2
    slot[(kinds & CAPITAL > 0) & (after & ENDS == 0)] = 3  # a capital inside a sentence starts a name
    return literal, slot, (kinds & CAPITAL > 0) & (kinds & STARTER == 0) & (slot == 0)


def readings(literal: np.ndarray, slot: np.ndarray, name: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of all windows of ``size`` words, then of those that change if names may start a sentence.

    Windows that are mostly placeholders would match any list of numbers;
    they keep their literal words.
    """
    n = len(literal) - size + 1
    if n <= 0:
        return [(np.empty(0, np.int64), np.empty(0, np.uint64))] * 2
    weights = [np.uint64(pow(_STEP, at + 1, 2**64) | 1) for at in range(size)]
    template, plain = np.where(slot, slot.astype(np.uint64), literal), np.zeros(n, np.uint64)
    for at, weight in enumerate(weights):
        plain += template[at:at + n] * weight
    names = np.flatnonzero(name)
    change, named, touched = np.uint64(3) - literal[names], plain.copy(), np.zeros(n, bool)
    for at, weight in enumerate(weights):
        inside = (names >= at) & (names < n + at)
        named[names[inside] - at] += change[inside] * weight
        touched[names[inside] - at] = True

    def finished(hashes: np.ndarray, placeholder: np.ndarray) -> np.ndarray:
        filled = np.concatenate([[0], np.cumsum(placeholder)])
        mostly = np.flatnonzero(2 * (filled[size:] - filled[:n]) > size)
        by_word = np.ones(len(mostly), np.uint64)
        for at, weight in enumerate(weights):
            by_word += literal[mostly + at] * weight
        hashes[mostly] = by_word
        return hashes

    other = np.flatnonzero(touched)
    return [(np.arange(n), _mix(finished(plain, slot > 0))), (other, _mix(finished(named, (slot > 0) | name)[other]))]


class Benchmark:
    """Hashed template windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in items]
        self.words = [text.split() for _, text in items]
        literal, slot, name = templates(self.words, Words())
        by_size: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        start = 0
        for item, words in enumerate(self.words):
            own = slice(start, start := start + len(words))
            size = min(WINDOW, len(words))
            if size:
                for named, (at, hashes) in enumerate(readings(literal[own], slot[own], name[own], size)):
                    by_size[size].append((hashes, np.stack([np.full(len(at), item), at, np.full(len(at), named)], 1)))
        self.tables = {}
        for size, found in by_size.items():
            hashes = np.concatenate([h for h, _ in found])
            places = np.concatenate([p for _, p in found])
            order = np.argsort(hashes, kind="stable")
            self.tables[size] = hashes[order], places[order]

    def leaks(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Per text: the identifiers of benchmark items in it and how many of their words."""
        split, known = [text.split() for text in texts], Words()
        literal, slot, name = templates(split, known)
        starts = np.cumsum([0, *map(len, split)])
        # Matches without names at the start of a sentence also count by themselves.
        covered: dict[tuple[int, int, int, bool], set[int]] = defaultdict(set)
        for size, (hashes, places) in self.tables.items():
            for named, (positions, own) in enumerate(readings(literal, slot, name, size)):
                first = np.searchsorted(hashes, own)
                for hit in np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == own):
                    at = positions[hit]
                    text = int(np.searchsorted(starts, at, side="right")) - 1
                    if at + size > starts[text + 1]:
                        continue  # the window runs into the next text
                    match = first[hit]
                    while match < len(hashes) and hashes[match] == own[hit]:
                        item, place, item_named = places[match]
                        shift = int(at - starts[text] - place)
                        for wide in (True,) if named or item_named else (False, True):
                            covered[text, int(item), shift, wide].update(range(place, place + size))
                        match += 1
        best: list[dict[int, int]] = [{} for _ in texts]
        for (text, item, shift, _), matched in covered.items():
            least = min(LEAK_WORDS, len(self.words[item]))
            if len(matched) >= least and (n := self._agreeing(split[text], self.words[item], shift, matched)) >= least:
                best[text][item] = max(best[text].get(item, 0), n)
        return [sorted((self.ids[item], n) for item, n in found.items()) for found in best]

    @staticmethod
    def _agreeing(text: list[str], item: list[str], shift: int, matched: set[int]) -> int:
        """How many of the aligned words count: long runs of the same words, and the rest if its placeholders agree."""
        bare = re.compile(r"[^\w]+")
        pairs = [(at, bare.sub("", item[at]).lower(), bare.sub("", text[at + shift]).lower()) for at in sorted(matched)]
        copied, run = set(), []
        for at, then, now in [*pairs, (-1, "", "-")]:
            if run and (then != now or at != run[-1] + 1):
                copied.update(run if len(run) >= LEAK_WORDS else ())
                run = []
            if then == now:
                run.append(at)
        stands_for: dict[str, str] = {}
        agree = all(stands_for.setdefault(then, now) == now for at, then, now in pairs if at not in copied)
        return len(matched) if agree else len(copied)


def leaks_column(text, benchmark: DataFrame):
    """``array<struct<item_id, n_words>>``: benchmark items found in a text column.

    The benchmark is the query set: its items are taken in blocks of bounded
    size, and each block is looked up in every text.  Null and empty texts
    and items match nothing.
    """
    session = benchmark.sparkSession
    kind = benchmark.schema["item_id"].dataType.simpleString()
    item = pa.struct([("item_id", pa.string() if kind == "string" else pa.int64()), ("n_words", pa.int32())])

    def lookup(items):
        shared = session.sparkContext.broadcast(Benchmark(items))

        def find(column: pa.Array) -> pa.Array:
            texts, out, start = [t or "" for t in column.to_pylist()], [], 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= BLOCK_CHARS):
                    size += len(texts[end])
                    end += 1
                out += shared.value.leaks(texts[start:end])
                start = end
            return pa.array([[{"item_id": i, "n_words": n} for i, n in found] for found in out], pa.list_(item))

        return F.arrow_udf(find, f"array<struct<item_id:{kind},n_words:int>>").asNondeterministic()(text)

    columns, block, size = [], [], 0
    rows = benchmark.where("text IS NOT NULL").select("item_id", "text").orderBy("item_id", "text")
    for row in rows.toLocalIterator():
        block.append((row.item_id, row.text))
        size += row.text.count(" ") + 1
        if size >= BLOCK_WORDS:
            columns.append(lookup(block))
            block, size = [], 0
    return F.concat(*columns, lookup(block)) if columns else lookup(block)
