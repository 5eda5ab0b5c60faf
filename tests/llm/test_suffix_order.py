import random

import numpy as np
import pytest

from cohortlens.llm.suffix_order import lyndon_groups, suffix_ranks


def joined(collections):
    """Codes with a 0 around each text, and the number of the collection at each position."""
    codes, numbers = [], []
    for number, texts in enumerate(collections):
        part = [0]
        for text in texts:
            part += [*(b + 1 for b in text), 0]
        codes += part
        numbers += [number] * len(part)
    return np.array(codes, np.int64), np.array(numbers)


def suffix(codes, at):
    end = at
    while codes[end]:
        end += 1
    return tuple(codes[at:end])


def random_collections(seed, letters):
    rng = random.Random(seed)
    return [[bytes(rng.choices(letters, k=rng.randrange(40))) * rng.choice([1, 1, 3]) for _ in range(rng.randrange(6))]
            for _ in range(40)] + [[b"a" * 200], [], [b""], [b"ab" * 90, b"ab" * 90, b"b" + b"ab" * 90], [bytes([0, 255, 0])]]


@pytest.mark.parametrize("seed, letters", [(1, b"a"), (2, b"ab"), (3, b"abc"), (4, bytes(range(256)))])
def test_ranks_follow_sorted_suffixes(seed, letters):
    codes, numbers = joined(random_collections(seed, letters))
    ranks = suffix_ranks(codes, numbers)
    for number in range(numbers[-1] + 1):
        inside = np.flatnonzero((numbers == number) & (codes > 0))
        by_rank = [suffix(codes, at) for at in inside[np.argsort(ranks[inside])]]
        assert by_rank == sorted(by_rank)
    assert len(set(ranks[codes > 0])) == (codes > 0).sum()


def test_groups_are_lyndon_prefixes():
    codes, numbers = joined(random_collections(5, b"ab"))
    group, _, length = lyndon_groups(codes, numbers)
    words = {}
    for at in np.flatnonzero(codes):
        rest = suffix(codes, at)
        smaller = next((i for i in range(1, len(rest)) if rest[i:] < rest), len(rest))
        assert length[at] == smaller
        assert words.setdefault((numbers[at], rest[:smaller]), group[at]) == group[at]
    assert len(set(words.values())) == len(words)


def test_no_text():
    assert len(suffix_ranks(np.empty(0, np.int64), np.empty(0, np.int64))) == 0
