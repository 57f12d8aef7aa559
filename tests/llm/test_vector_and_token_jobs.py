"""Vector codes, top-k search and token alignment against brute-force versions in plain Python."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermend.llm import token_alignment, topk_search, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, vector string, entry int, score int, size int, sum int, of int"


def made_up_vectors(n=130, size=32):
    """Made-up vectors with many ties, copies, nulls and odd components, in a table with clashing column names."""
    draw = np.random.default_rng(5)
    rows = [(i, (draw.integers(-3, 4, size) / 16).tolist(), int(i % 3) if i % 7 else None) for i in range(n)]
    same = rows[3][1]
    rows += [(n + i, same, 1) for i in range(40)]
    rows += [(900, None, 1), (950, [*same[1:], None], 1), (951, [*same[1:], math.nan], None), (1000, [*same[1:], math.inf], 2),
             (1001, [1e30, *same[1:]], 2), (1050, [0.0] * size, 0), (1100, [-x for x in same], 0)]
    return [(*row, "v", 1, 2, 3, 4, 5) for row in rows]


def kept(rows):
    return [(r[0], [math.floor(256 * x) for x in np.array(r[1], np.float32).astype(float).tolist()], r[2]) for r in rows
            if r[1] is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in r[1])]


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's rounds that compare every part with every entry."""
    width = len(rows[0][1]) // parts
    split = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in rows]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))[:entries]
    books = [[split[i][p] for i in first] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for row in split:
                members[nearest(row[p], books[p])[1]].append(row[p])
            for k, found in members.items():
                books[p][k] = [sum(c) // len(found) for c in zip(*found, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(row[p], books[p]) for p in range(parts)] for row in split]
    errors = [sum(d for d, _ in row) for row in found]
    by_label = defaultdict(int)
    for (_, _, label), error in zip(rows, errors, strict=True):
        by_label[label] += error
    return sorted((r[0], "".join(f"{k:02x}" for _, k in row), error, by_label[r[2]], digest)
                  for r, row, error in zip(rows, found, errors, strict=True))


@pytest.mark.parametrize(("entries", "rounds"), [(64, 2), (7, 4), (3, 0)])
def test_vector_codes_equal_plain_rounds(spark, entries, rounds):
    rows = made_up_vectors()
    got = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS), entries=entries, rounds=rounds)
    assert sorted(map(tuple, got.collect())) == plain_codes(kept(rows), 16, entries, rounds)


def test_vector_codes_of_stored_embeddings(spark, sf001):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in pq.read_table(f"{sf001}/embeddings.parquet").to_pylist()]
    got = vector_codes.encode_embeddings(spark, sf001)
    assert sorted(map(tuple, got.collect())) == plain_codes(kept(rows), 16, 64, 2)


def test_vector_codes_of_few_short_and_no_vectors(spark):
    assert vector_codes.encode_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    short = [(None, [0.5], None), (1, [0.5, 0.25], 1), (1, [0.5, 0.25], 1), (2, [], 1)]
    got = vector_codes.encode_vectors(spark.createDataFrame(short, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == 4 and all(r["error"] == 0 and len(r["code"]) == 32 for r in got)


def plain_search(rows, step, top):
    found = []
    for query, q, _ in rows:
        if query % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v, _ in rows if i != query)
            found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:top])]
    return sorted(found)


@pytest.mark.parametrize(("block", "top", "slices"), [(1 << 19, 5, 2), (400, 5, 2), (900, 3, 5), (1 << 19, 500, 1)])
def test_search_equals_sorting_all_scores(spark, monkeypatch, block, top, slices):
    monkeypatch.setattr(topk_search, "BLOCK", block)
    rows = made_up_vectors()
    got = topk_search.search_top(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0, top, slices)
    assert sorted(map(tuple, got.collect())) == plain_search(kept(rows), 50, top)


def test_search_of_stored_embeddings(spark, sf001):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in pq.read_table(f"{sf001}/embeddings.parquet").to_pylist()]
    assert sorted(map(tuple, topk_search.search_embeddings(spark, sf001).collect())) == plain_search(kept(rows), 50, 5)


def test_search_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>"
    asked = F.col("vec_id") == 0
    assert topk_search.search_top(spark.createDataFrame([], schema), asked).collect() == []
    assert topk_search.search_top(spark.createDataFrame([(0, [1.0])], schema), asked).collect() == []
    mixed = [(0, [1.0, -1.0]), (0, [1.0, -1.0]), (1, [-3.0, 1.0]), (1, [-3.0, 1.0]), (2, [1.0]), (None, [1.0, 1.0]), (3, [])]
    got = topk_search.search_top(spark.createDataFrame(mixed, schema), asked)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, -4 * 65536), (0, 2, 1, -4 * 65536)]


# Made-up texts: nulls, empty and very long ones, special tokens, spaces of many kinds and a text that cannot come back.
TEXTS = [None, "", " ", "a", "a  b\n\n c\t", "Hello, world! It's 12345 <|endoftext|> </s> <unk> <0x0A>", "naïve café ☕ 日本語 🙂\x00\x1f",
         "under▁score", "word " * 30_000, "x" * 3_000, " " * 3_000, "é" * 500, "a", "plain text, plain text"]


@pytest.fixture(scope="module")
def plain_tokenizers():
    """Both tokenizers by their own libraries, with each entry's bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{token_alignment.BYTE_LEVEL_FILE}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECE_FILE}")
    return a, b


def plain_tokens(text, tokenizers):
    """Ids and end offsets of both tokenizers' tokens in the text's bytes."""
    a, b = tokenizers
    if not text:
        return [], [], [], []
    raw = " " + text
    found = a.encode(raw, add_special_tokens=False)
    letters = token_alignment._byte_of_letter()
    parts_a = [bytes(letters[c] for c in token) for token in found.tokens]
    ids = b.encode(text)
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    if not b"".join(parts_a) == b"".join(parts_b) == raw.encode():
        return [], [], [], []
    return found.ids, np.cumsum([len(p) for p in parts_a]).tolist(), ids, np.cumsum([len(p) for p in parts_b]).tolist()


def plain_alignment(texts, tokenizers):
    rows, counts = [], Counter()
    for doc, text in texts:
        a, ends_a, b, ends_b = plain_tokens(text, tokenizers)
        places = [{end: k for k, end in enumerate(ends)} for ends in (ends_a, ends_b)]
        shared = sorted(places[0].keys() & places[1].keys())
        links = [(a[places[0][end]], b[places[1][end]]) for end in shared]
        groups, i, j = [], 0, 0
        for end in shared:
            k, m = places[0][end] + 1, places[1][end] + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        counts.update(links)
        rows.append((doc, len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return sorted((doc, n_a, n_b, len(links), len(links), sum(counts[link] == highest[link[1]] for link in links),
                   sum(counts[link] for link in links), digest) for doc, n_a, n_b, links, digest in rows)


@pytest.mark.parametrize("lookup", [1 << 18, 20])
def test_alignment_equals_a_plain_version(spark, sf0001, plain_tokenizers, monkeypatch, lookup):
    monkeypatch.setattr(token_alignment, "LOOKUP_PAIRS", lookup)
    monkeypatch.setattr(token_alignment, "SLICE", 5_000)
    stored = pq.read_table(f"{sf0001}/documents.parquet", columns=["text"])["text"].to_pylist()
    texts = list(enumerate(TEXTS + stored))
    docs = spark.createDataFrame([(i, text, 1, "r") for i, text in texts], "doc_id long, text string, row int, times string")
    assert sorted(map(tuple, token_alignment.align_documents(docs).collect())) == plain_alignment(texts, plain_tokenizers)


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_byte_level_tokens_are_those_of_the_vocabulary_file(plain_tokenizers):
    ours = token_alignment.ByteLevelTokenizer(f"{os.environ['TOKENIZER_DIR']}/{token_alignment.BYTE_LEVEL_FILE}")

    @settings(max_examples=500, deadline=None)
    @given(st.text(max_size=60))
    def check(text):
        ids = ours.encode(text).tolist()
        assert ids == plain_tokenizers[0].encode(text, add_special_tokens=False).ids
        assert b"".join(ours.entries[i] for i in ids) == text.encode()

    check()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=60), st.lists(st.integers(1, 3), min_size=1, max_size=60), st.integers(1, 9))
def test_shared_ends_are_the_common_ends(steps_a, steps_b, stride):
    a, b = np.cumsum(steps_a), np.cumsum(steps_b)
    total = max(a[-1], b[-1])
    a, b = (x if x[-1] == total else np.append(x, total) for x in (a, b))
    _, i, j = np.intersect1d(a, b, return_indices=True)
    found = token_alignment.shared_ends(a, b, stride)
    assert found[0].tolist() == i.tolist() and found[1].tolist() == j.tolist()
