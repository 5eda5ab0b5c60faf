"""Language of whole texts, with the spans of mixed-language ones.

The script of a word narrows its candidate languages.  Character trigrams
score the word in each of them, and a Viterbi pass with a penalty for every
change of language turns the word scores into spans.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.chains import viterbi

UNDETERMINED = "und"
#: First code point of a range of scripts and the script's name.
SCRIPT_RANGES = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
                 (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
                 (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
                 (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
                 (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x323B0, "other")]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
TRIGRAMS = 1 << 16
#: A language takes part for a script that makes up this share of its letters.
SCRIPT_SHARE = 0.01
#: Log-likelihood that a change of language must win back.
SWITCH_PENALTY = 12.0
#: Characters whose words get their languages at once.
BLOCK_CHARS = 1_000_000
#: Characters whose trigrams are held at once, which bounds a task's memory.
TRIGRAM_CHARS = 200_000

_tables: dict[str, np.ndarray] = {}


def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case letter or 32 if it is no letter, and its script."""
    if not _tables:
        size, starts = 0x323B0, [start for start, _ in SCRIPT_RANGES]
        letters = np.full(size + 1, 32, np.uint32)
        for code in range(size):
            if (char := chr(code)).isalpha():
                letters[code] = ord(low) if len(low := char.lower()) == 1 else code
        scripts = np.zeros(size + 1, np.int8)
        for i, start in enumerate(starts):
            scripts[start:] = SCRIPTS.index(SCRIPT_RANGES[bisect_right(starts, start) - 1][1])
        _tables.update(letters=letters, scripts=scripts)
    return _tables["letters"], _tables["scripts"]


def _trigrams(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Of joined texts: words' first and last positions, scripts, and hashed trigrams per position."""
    letters, scripts = _characters()
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(codes, len(letters) - 1)
    low = letters[codes]
    edges = np.flatnonzero(np.diff(low != 32))
    firsts, ends = edges[::2] + 1, edges[1::2] + 1
    hashed = low * np.uint32(0x9E3779B1)
    hashed[1:] ^= low[:-1] * np.uint32(0x85EBCA77)
    hashed[:-1] ^= low[1:] * np.uint32(0xC2B2AE3D)
    return firsts, ends, scripts[codes[firsts]], ((hashed ^ hashed >> 15) % TRIGRAMS).astype(np.int32), low != 32


def _blocks(texts: list[str], most: int):
    """Index ranges of neighbouring texts with about ``most`` characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield start, len(texts)


class LanguageModel:
    """Trigram log-likelihoods and scripts of each learned language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.array([counts[name] for name in self.languages]).reshape(-1, TRIGRAMS + len(SCRIPTS))
        grams, scripts = table[:, :TRIGRAMS] + 0.5, table[:, TRIGRAMS:]
        self.likelihood = np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32).copy()
        self.writes = (scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)).T.copy()
        self.writes |= ~self.writes.any(1, keepdims=True)  # an unseen script leaves every language open

    def _word_scores(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Of joined texts: words' first and last positions, and their scores in each language."""
        found, start = [], 0
        for a, b in _blocks(texts, TRIGRAM_CHARS):
            firsts, ends, scripts, grams, _ = _trigrams(texts[a:b])
            sums = np.zeros((len(grams) + 1, len(self.languages)))
            np.cumsum(self.likelihood[grams], axis=0, out=sums[1:])
            found.append((firsts + start, ends + start,
                          np.where(self.writes[scripts], sums[ends] - sums[firsts], -1e6)))
            start += sum(len(text) + 1 for text in texts[a:b])
        return tuple(map(np.concatenate, zip(*found)))

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """Spans of one language in each text: first character, end and language."""
        found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        if not texts or not self.languages:
            return found
        firsts, ends, scores = self._word_scores(texts)
        if not len(firsts):
            return found
        offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
        text_of = np.searchsorted(offsets, firsts, side="right") - 1
        moves = -SWITCH_PENALTY * (1 - np.eye(len(self.languages)))
        labels = viterbi(scores, np.unique(text_of, return_counts=True)[1], moves)
        new = np.flatnonzero(np.diff(text_of, prepend=-1) | np.diff(labels, prepend=-1))
        for a, b in zip(new, [*new[1:], len(firsts)]):
            text = text_of[a]
            found[text].append((int(firsts[a] - offsets[text]), int(ends[b - 1] - offsets[text]),
                                self.languages[labels[a]]))
        return found


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count trigrams and scripts per ``lang`` over all given texts.

    Rows without text or ``lang`` teach nothing.  The driver receives one
    count per language and hashed trigram, whatever the number of texts.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, names = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
            for name in set(names):
                own = [t for t, n in zip(texts, names) if n == name]
                total = totals.setdefault(name, np.zeros(TRIGRAMS + len(SCRIPTS), np.int64))
                for a, b in _blocks(own, TRIGRAM_CHARS):
                    firsts, ends, scripts, grams, is_letter = _trigrams(own[a:b])
                    total[:TRIGRAMS] += np.bincount(grams[is_letter], minlength=TRIGRAMS)
                    total[TRIGRAMS:] += np.bincount(scripts, ends - firsts, len(SCRIPTS)).astype(np.int64)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                              pa.array(total[seen])], ["lang", "feature", "n"])

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    counted = (known.mapInArrow(count, "lang string, feature int, n bigint")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    counts = {}
    for name, own in counted.groupby("lang"):
        counts[name] = np.zeros(TRIGRAMS + len(SCRIPTS))
        counts[name][own["feature"]] = own["n"]
    return LanguageModel(counts)


def language_column(text, model: LanguageModel, session):
    """``struct<lang, score, spans>`` of a text column.

    ``lang`` has the most letters among the spans (the first by name if equal)
    and ``score`` is its share of them.  A null text and one without letters
    are undetermined, with score 0 and no spans.
    """
    shared = session.sparkContext.broadcast(model)

    def detect(column: pa.Array) -> pa.Array:
        texts, out = [t or "" for t in column.to_pylist()], []
        for a, b in _blocks(texts, BLOCK_CHARS):
            for spans in shared.value.spans(texts[a:b]):
                sizes: dict[str, int] = {}
                for start, end, name in spans:
                    sizes[name] = sizes.get(name, 0) + end - start
                best = min(sizes, key=lambda name: (-sizes[name], name), default=UNDETERMINED)
                out.append({"lang": best, "score": sizes.get(best, 0) / max(sum(sizes.values()), 1),
                            "spans": [{"start": s, "end": e, "lang": name} for s, e, name in spans]})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(
            pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))]))

    kind = "struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"
    return F.arrow_udf(detect, kind).asNondeterministic()(text)
