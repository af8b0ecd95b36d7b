import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardbook.llm.packing import TOKENIZER_FILE, encoder, pack_documents, packed, read_ranks


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("histogram", [{}, {1: 1}, {63: 1}, {63: 5}, {40: 7, 3: 1}, {33: 1000}, {1: 1000},
                                       {n: n * 7 % 13 for n in range(1, 64)}])
def test_every_token_has_one_place_and_sequences_are_full(histogram):
    covered, sequences = defaultdict(int), defaultdict(list)
    for p in packed(histogram, 64):
        for k in range(p.count):
            covered[p.source, p.rank + k] |= (1 << p.length) - 1 << p.start
            sequences[p.sequence + k].append((p.offset, p.length))
    assert covered == {(n, r): (1 << n) - 1 for n, count in histogram.items() for r in range(count)}
    short = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        if at < 64:
            short.append(at)
    assert len(set(short)) == len(short) and all(n & n - 1 == 0 for n in short)
    assert sum(n * p.count for p in packed(histogram, 64) for n in [p.length]) == sum(n * c for n, c in histogram.items())


def test_ids_equal_those_of_the_tokenizer_file(whole):
    rng = random.Random(3)
    parts = ["word", "it's", " ", "  ", "\n", "\n\n", "\t", "é", "naïve", "42", "...", "x'll", "日本", " ", "<|endoftext|>", "'", " "]
    texts = ["", " ", "a", " a", "a ", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(800)),
             *(" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(800))]
    encode = encoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
    assert [encode(t).tolist() for t in texts] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_give_the_documents_back(spark, whole):
    # texts made up for the test: null, empty, repeated and long ones, under null and repeated ids
    texts = [None, "", "one two three", "one two three", "word " * 700, "longer text " * 90, *("w " * n for n in range(60))]
    docs = spark.createDataFrame([(i % 20 if i else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, length string").repartition(3)
    rows = pack_documents(docs, size=64).collect()
    want = sorted((i % 20 if i else -1, [*whole.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in enumerate(texts))
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in want)
    assert sum(r.start == 0 for r in rows) == len(texts)
    by_sequence = defaultdict(list)
    for r in rows:
        assert len(r.tokens) == 4 * r.length
        by_sequence[r.sequence_id].append(r)
    assert all(sum(r.length for r in x) in (1, 2, 4, 8, 16, 32, 64) for x in by_sequence.values())
    assert sum(sum(r.length for r in x) < 64 for x in by_sequence.values()) <= 6
    single = [(k, ids) for k, ids in want if [x for x, _ in want].count(k) == 1]
    for k, ids in single:
        own = sorted((r for r in rows if (-1 if r.doc_id is None else r.doc_id) == k), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.tokens, "<u4") for r in own]).tolist() == ids


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
