"""Text jobs against brute-force versions in plain Python, on stored and on small made-up rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgermend.llm import language_model, mixing, ngram_join, packing, quality_classifier, quality_rules
from ledgermend.llm.text_statistics import REPEAT_WINDOW

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string, verdict string, statistics int, node string"

# Made-up rows: nulls, empty and very long texts, copies, ties, repeated rows and clashing column names.
ODD = [
    (1, "a b c d e f g h i j", "x", "v", 1, "n"), (1, "a b c d e f g h i j", "x", "v", 1, "n"),
    (2, "A B C D E F G H I J", "x", None, 1, "n"), (3, None, None, "v", None, None), (4, "", "y", "v", 1, "n"),
    (5, " \n\t ", "y", "v", 1, "n"), (6, "solo", "y", "v", 1, "n"), (7, "solo", None, "v", 1, "n"),
    (8, " ".join(f"w{i}" for i in range(30_000)), "x", "v", 1, "n"), (None, "no id\nno id\nno id", "z", "v", 1, "n"),
    (9, "é ü\xa0ß " * 9, "z", "v", 1, "n"), (1, "another text under the same id as before", "x", "v", 1, "n"),
]


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def counts(text):
    tokens, text = words(text), text or ""
    lines, dup = set(), 0
    for line in text.split("\n"):
        if words(line):
            dup += line in lines
            lines.add(line)
    runs = [tuple(tokens[i: i + REPEAT_WINDOW]) for i in range(len(tokens) - REPEAT_WINDOW + 1)]
    often = Counter(runs)
    covered = {k for i, run in enumerate(runs) if often[run] > 1 for k in range(i, i + REPEAT_WINDOW)}
    return len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_base_counts_equal_brute_force(spark, odd, odd_docs):
    stored = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    rows = stored.union(odd_docs.select("doc_id", "text"))
    judged = rows.select("text", quality_rules.judged(rows["text"], None).alias("v"))
    for text, verdict in judged.collect():
        assert tuple(verdict)[:5] == counts(text)


def test_quality_rules_on_held_out_documents(spark, odd_docs, no_labels, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    known = labels.groupBy("doc_id").agg({"quality": "min"}).toDF("doc_id", "quality")
    kept = quality_rules.keep_good(docs, labels.where("doc_id % 3 > 0"))
    asked = known.where("doc_id % 3 = 0").join(docs.select("doc_id").distinct(), "doc_id")
    shares = dict(asked.join(kept.selectExpr("doc_id", "1 AS kept").distinct(), "doc_id", "left")
                  .groupBy("quality").agg({"kept": "count", "doc_id": "count"}).selectExpr(
                      "quality", "`count(kept)` / `count(doc_id)`").collect())
    assert shares[1] > 0.93 and shares[0] < 0.05
    assert kept.columns == docs.columns
    plain = quality_rules.keep_good(odd_docs, no_labels)
    assert {r["doc_id"] for r in plain.collect()} == {1, 2, 8} and plain.columns == odd_docs.columns


def test_quality_classifier_on_held_out_documents(spark, odd_docs, empty_docs, no_labels, sf01):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = quality_classifier.score_quality(spark, sf01).collect()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    held = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([label == predicted for label, predicted in held]) > 0.97
    # Without labels there is one score for all, that of an even chance.
    assert quality_classifier.keep_accepted(odd_docs, no_labels).count() == 0
    assert quality_classifier.keep_accepted(empty_docs, no_labels).columns == empty_docs.columns


def test_rules_are_readable_and_score_as_described():
    model = quality_classifier.RuleEnsemble(0.5, [(("log_words", True, 2.0), ("symbol_share", False, 0.1))], [-1.5])
    assert model.describe() == ["-1.500 if log_words > 2 and symbol_share <= 0.1"]


def shingles(text):
    tokens = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in words(text)]
    if len(tokens) < 5:
        return {tuple(tokens)} if tokens else set()
    return {tuple(tokens[i: i + 5]) for i in range(len(tokens) - 4)}


def near_duplicates(rows):
    """Components by comparing every pair that shares a shingle."""
    sets = [shingles(text) for _, text in rows]
    where, root = defaultdict(list), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in enumerate(sets):
        met = Counter(j for s in own for j in where[s])
        for j, common in met.items():
            if 100 * common >= 80 * (len(own) + len(sets[j]) - common):
                root[find(i)] = find(j)
        for s in own:
            where[s].append(i)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((str(d), len(sets[i]), str(smallest.get(find(i)))) for i, (d, _) in enumerate(rows))


def chain(n=60):
    """Texts in which each is similar to the next alone, so that links form one long chain."""
    tokens = [f"t{i}" for i in range(40 + 3 * n)]
    return [(1000 + k, " ".join(tokens[3 * k: 3 * k + 40])) for k in range(n)]


@pytest.mark.parametrize("rows", ["stored", "made up", "chain"])
def test_near_duplicates_equal_brute_force(spark, odd, rows):
    if rows == "stored":
        given = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    else:
        given = [r[:2] for r in ODD] if rows == "made up" else chain()
    found = ngram_join.near_duplicates(spark.createDataFrame(given, "doc_id long, text string"))
    assert sorted((str(a), n, str(c)) for a, n, c in found.collect()) == near_duplicates(given)


def test_one_of_each_group_stays(odd_docs, empty_docs):
    kept = ngram_join.keep_one_of_each(odd_docs)
    texts = Counter((r["text"] or "").lower()[:12] for r in kept.collect())
    assert kept.columns == odd_docs.columns and texts["a b c d e f "] == 1 and texts["solo"] == 1
    assert texts["another text"] == 1 and kept.count() == 9
    assert ngram_join.keep_one_of_each(empty_docs).count() == 0


def targets(sizes):
    """Share out 150 % of all words by weight, again and again while a source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_its_targets(spark, odd, sf001):
    for folder in (odd, sf001):
        rows = mixing.mix_report(spark, folder).collect()
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()
        assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((r["doc_id"], len(words(r["text"]))) for r in docs)
        sizes, taken = Counter(), Counter()
        for r in docs:
            sizes[r["source"]] += len(words(r["text"]))
        expected = targets(sizes)
        assert {r["source_size"] for r in rows} == set(sizes.values())
        for r in rows:
            assert r["taken"] in (0, r["size"], 2 * r["size"])
            taken[r["target"]] += r["taken"]
        assert sorted({round(r["target"], 3) for r in rows}) == pytest.approx(sorted({round(t, 3) for t in expected.values()}))
        assert sum(taken.values()) == pytest.approx(sum(expected.values()), rel=0.02)
        assert rows == mixing.mix_report(spark, folder).collect()


def test_mixed_documents_keep_their_columns(odd_docs, empty_docs):
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in odd_docs.collect()}
    assert mixing.mix(empty_docs).count() == 0


def test_packed_pieces_give_back_every_text(odd_docs, empty_docs):
    sequences = packing.pack(odd_docs).collect()
    texts = defaultdict(list)
    for s in sequences:
        assert s["n_words"] <= s["length"] and s["length"] in packing.LENGTHS
        assert s["length"] == min(n for n in packing.LENGTHS if n >= s["n_words"])
        assert s["n_words"] == sum(len(words(t)) for t in s["texts"])
        for piece, text in zip(s["pieces"], s["texts"], strict=True):
            texts[piece["doc_id"]].append((piece["first_word"], text))
    for doc_id in {r[0] for r in ODD}:
        given = "".join(sorted("".join(r[1] or "" for r in ODD if r[0] == doc_id)))
        assert "".join(sorted("".join(t for _, t in texts[doc_id]))) == given
    assert "".join(t for _, t in sorted(texts[8])) == ODD[8][1]
    assert packing.pack(empty_docs).count() == 0


def test_best_fit_takes_the_tightest_bin_and_cuts_it_down():
    bins, lengths = packing.best_fit([600, 400, 100, 24], (512, 1024))
    assert [sorted(b) for b in bins] == [[0, 1, 3], [2]] and lengths == [1024, 512]


def test_language_model_equals_brute_force(spark, odd):
    rows = language_model.score_documents(spark, odd).collect()
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    end = None

    def tokens(text):
        return [*(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in words(text)), end]

    held = {d: d is not None and zlib.crc32(str(d).encode()) % 5 == 1 for d, _ in docs}
    train = [tokens(text) for d, text in docs if not held[d]]
    grams = [Counter(tuple(t[i: i + n]) for t in train for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total, known = sum(grams[0].values()), len(grams[0])

    def single(word):
        return (grams[0][(word,)] + 0.5) / (total + 0.5 * (known + 1))

    following = [defaultdict(list) for _ in range(2)]
    for k in (1, 2):
        for gram, n in grams[k].items():
            following[k - 1][gram[:-1]].append(n)

    def chance(context, word):
        if not context:
            return single(word)
        lower, all_ = chance(context[1:], word), following[len(context) - 1].get(context)
        if not all_:
            return lower
        n = grams[len(context)][(*context, word)]
        own = (n - language_model.DISCOUNT) / sum(all_) if n else 0.0
        return own + language_model.DISCOUNT * len(all_) / sum(all_) * lower

    expected = Counter()
    for doc_id, text in docs:
        t = tokens(text)
        base = sum(math.log10(single(w)) for w in t)
        score = sum(math.log10(chance(tuple(t[max(i - 2, 0): i]), w)) for i, w in enumerate(t))
        expected[(doc_id, held[doc_id], len(t), sum(grams[0][(w,)] > 0 for w in t), total, round(base, 4))] += 1
        texts = expected.setdefault("scores", {})
        texts[(doc_id, len(t), round(base, 4))] = score
    scores = expected.pop("scores")
    got = Counter((*tuple(r)[:5], round(r["base_score"], 4)) for r in rows)
    assert got == expected
    for r in rows:
        assert r["score"] == pytest.approx(scores[(r["doc_id"], r["n_tokens"], round(r["base_score"], 4))], rel=2e-3, abs=0.01)


def test_language_model_knows_what_it_saw_once(spark):
    # Made-up texts of the same words: one as it was learned, one in another order.
    seen, other = "the old mill grinds fine white flour", "flour white fine grinds mill old the"
    trie = language_model.train(spark.createDataFrame([(seen,)], "text string"))
    scores = language_model.scores(pa.array([seen, other]), trie).field("score").to_pylist()
    assert scores[0] > scores[1] + 2


def test_language_model_reads_its_files_once_for_many_texts(spark, monkeypatch):
    trie = language_model.train(spark.createDataFrame([("one two three",)], "text string"))
    read = []
    part = language_model._Level.part
    monkeypatch.setattr(language_model._Level, "part", lambda level, i: read.append((id(level), i)) or part(level, i))
    scores = language_model.scores(pa.array(["one two three" + " " * 600_000] * 4), trie)
    assert len(set(scores.field("score").to_pylist())) == 1
    assert len(read) == len(set(read))


def test_language_model_without_training_texts(spark, empty_docs):
    trie = language_model.train(empty_docs.select("text"))
    assert trie.n_tokens == 0 and len(trie.levels) == 1
