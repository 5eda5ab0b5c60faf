import itertools

import numpy as np

from cohortlens.llm.chains import ConditionalRandomField, viterbi


def test_viterbi_equals_trying_every_path():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 5, 3, 6, 2])
    scores, moves = rng.normal(size=(lengths.sum(), 3)), rng.normal(size=(3, 3))
    got, at = viterbi(scores, lengths, moves), 0
    for n in lengths:
        def value(path):
            return sum(scores[at + t, s] for t, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        assert tuple(got[at:at + n]) == max(itertools.product(range(3), repeat=int(n)), key=value)
        at += n


def test_field_learns_from_neighbours():
    # "x" is labelled B only after "go": the label depends on the one before.
    sequences = [[["go"], ["x"], ["x"]], [["stop"], ["x"]], [["x"]], [["go"], ["x"]], [["stop"], ["x"], ["x"]]]
    labels = [["G", "B", "A"], ["A", "A"], ["A"], ["G", "B"], ["A", "A", "A"]]
    field = ConditionalRandomField(["A", "B", "G"]).fit(sequences, labels)
    assert field.decode(sequences) == [x for own in labels for x in own]
    assert field.decode([[], [["unknown"]]]) and field.decode([]) == []
