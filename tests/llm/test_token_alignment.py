import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm import jobs, token_alignment
from cohortlens.llm.bpe import Vocabulary


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))


def ends(tokens):
    return np.cumsum([len(token) for token in tokens]).tolist()


def scores_by_definition(texts, tokenizers):
    """The result of the job from whole-text encodings and all overlapping byte ranges."""
    first, second = tokenizers
    byte_of = {token: rank for rank, token in Vocabulary.read(file("byte_bpe_50k.tiktoken")).ranks().items()}
    aligned = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(second.id_to_piece, b))]
        if b"".join(bytes_b) != (" " + text if text else "").encode():
            a = b = bytes_b = []
        ends_a, ends_b = ends([byte_of[i] for i in a]), ends(bytes_b)
        links = [(x, y) for x, low, high in zip(a, [0, *ends_a], ends_a)
                 for y, start, end in zip(b, [0, *ends_b], ends_b) if start < high and low < end]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            next_i, next_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:next_i])) + "|" + ",".join(map(str, b[j:next_j])))
            i, j = next_i, next_j
        aligned.append((a, b, groups, links))
    count = Counter(pair for *_, links in aligned for pair in set(links))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [(len(a), len(b), len(groups), len(links), sum(count[x, y] == best[x] for x, y in links),
             sum(count[pair] for pair in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
            for a, b, groups, links in aligned]


def test_scores_equal_their_definition(spark, tokenizers, monkeypatch):
    # Random mixtures of odd characters, made up for the test.
    rng = random.Random(6)
    alphabet = list("ab'stré 1٣² \n\t\r\x1c\x85　!,<|>") + ["  ", "\n\n", "漢字", "😀", " word", "<s>", "<0x41>", " the"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(150)]
    texts += [None, "", " ", "   ", "a ", "a▁b", "<|endoftext|>", "same text"] + ["same text"] * 40 + ["go " * 700, "\n"]
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, pair int")
    expected = scores_by_definition(texts, tokenizers)
    models = Vocabulary.read(file("byte_bpe_50k.tiktoken")), token_alignment.PieceModel.read(file("piece_bpe_32k.model"))
    for block in (7, 1 << 15):
        monkeypatch.setattr(token_alignment, "BLOCK_DOCUMENTS", block)
        aligned = token_alignment.align_documents(docs, *models)
        rows = token_alignment.score_documents(aligned).orderBy("doc_id").collect()
        assert len(rows) == len(texts)
        for row, wanted in zip(rows, expected):
            assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups_sha256) == wanted
        links = token_alignment.count_pairs(aligned).agg({"in_links": "sum"}).first()[0]
        assert links == sum(row.n_links for row in rows)


def test_bitmaps_come_back():
    rng = np.random.default_rng(1)
    keys, places = np.unique(rng.integers(0, [40, 3000], (9000, 2)) * [[1, 1]], axis=0).T
    keys = np.where(keys < 20, 0, keys)
    keys, places = np.unique(np.stack([keys, places], 1), axis=0).T
    found, sizes, bitmaps = token_alignment.pack_bitmaps(keys, places)
    assert (np.repeat(found, sizes) == keys).all()
    assert (token_alignment.unpack_bitmaps(bitmaps, sizes) == places).all()


def test_repeated_ids_and_empty_table(spark):
    models = Vocabulary.read(file("byte_bpe_50k.tiktoken")), token_alignment.PieceModel.read(file("piece_bpe_32k.model"))
    rows = [(1, "one"), (1, "one"), (None, "two")]
    for rows in (rows, []):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert token_alignment.score_documents(token_alignment.align_documents(docs, *models)).count() == len(rows)


def test_job(spark, sf001, tokenizers):
    rows = {row.doc_id: tuple(row)[1:] for row in jobs.align_tokenizers(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    expected = scores_by_definition([doc.text if len(doc.text or "") < 5000 else None for doc in docs], tokenizers)
    assert len(rows) == len(docs)
    for doc, wanted in zip(docs, expected):
        if wanted[-1]:
            assert rows[doc.doc_id][:4] == wanted[:4] and rows[doc.doc_id][-1] == wanted[-1]
