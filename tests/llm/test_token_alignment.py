"""Token links against the tokenizers' own libraries and plain loops over every pair of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from danmuflow.llm import token_alignment as A
from danmuflow.llm.bpe import byte_letters
from danmuflow.llm.queries import token_alignment, tokenizer_path

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def both_by_hand(texts):
    """Per text: token ids of A and B in groups."""
    a = Tokenizer.from_file(tokenizer_path(FILES[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(FILES[1]))
    byte = {c: i for i, c in enumerate(byte_letters())}
    out = []
    for text in texts:
        groups = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            said = ([bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]],
                    [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids[1], b.id_to_piece(ids[1]))])
            if b"".join(said[0]) == b"".join(said[1]) == (" " + text).encode():
                i = j = done = 0
                ends = [np.cumsum([len(t) for t in side]).tolist() for side in said]
                for end in sorted(set(ends[0]) & set(ends[1])):
                    i2, j2 = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
                    groups.append((ids[0][i:i2], ids[1][j:j2]))
                    i, j, done = i2, j2, end
        out.append(groups)
    return out


def summed_up(texts):
    every = both_by_hand(texts)
    linked = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in every]
    n = Counter(pair for links in linked for pair in links)
    highest = {}
    for (x, _), count in n.items():
        highest[x] = max(highest.get(x, 0), count)
    for groups, links in zip(every, linked):
        said = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
               sum(k for pair, k in links.items() if n[pair] == highest[pair[0]]), sum(k * n[pair] for pair, k in links.items()),
               hashlib.sha256(said.encode()).hexdigest() if said else "")


@pytest.mark.parametrize("frequent", [A.FREQUENT, 300, 0])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_job_on_tables(spark, monkeypatch, name, frequent):
    monkeypatch.setattr(A, "FREQUENT", frequent)
    d = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text").collect()
    want = [(r.doc_id, *x) for r, x in zip(rows, summed_up([r.text for r in rows]))]
    got = [tuple(r)[:8] for r in token_alignment(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_odd_texts(spark):
    # Made-up texts: control strings of both vocabularies, runs of white space, other scripts, broken and very long words.
    texts = [None, "", " ", "  a  b \n\n c\t", "<s>hi</s><|endoftext|><0x41> <unk>", "▁x", "naïve Straße 北京 😀👩‍👧 é́", "x" * 70_000,
             "\r\n 　   a", "a\x00b\x1c c\x85 d", " " * 3000 + "a", "1234567 3.14", "don't I'll WE'RE", "ﬁ Å ½ ｆｕｌｌ", "﻿bom"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, groups string").repartition(3)
    got = {r.doc_id: r.groups for r in A.align_tokens(df, *map(tokenizer_path, FILES)).collect()}
    want = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups) for groups in both_by_hand(texts)]
    assert got == dict(enumerate(want))
    empty = A.align_tokens(df.limit(0), *map(tokenizer_path, FILES))
    assert A.weigh_links(empty, 32_000).count() == 0


def test_sparse_product(monkeypatch):
    rng = np.random.default_rng(1)
    for terms in (1, 7, 1 << 20):
        monkeypatch.setattr(A, "TERMS", terms)
        for n, k, m in ((5, 4, 6), (1, 1, 1), (9, 3, 2), (0, 3, 2)):
            x, y = rng.integers(0, 3, (n, k)), rng.integers(0, 3, (k, m))
            sparse = [A.Csr.of(*(np.repeat(i, z[z > 0]) for i in np.nonzero(z)), z.shape) for z in (x, y)]
            product, dense = sparse[0] @ sparse[1], np.zeros((n, m), int)
            dense[product.rows(), product.columns] = product.values
            assert (dense == x @ y).all()
