"""Page and vector jobs: round trips, brute force and small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import html
import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermend.llm import embedding_join, html_text, url_filter, warc
from ledgermend.llm.elias_fano import EliasFano

PAGES = "page_id long, url string, html string, host string, match int"

# Made-up pages: nulls, repeated rows and payloads, odd addresses, a very long page.
ODD = [
    (1, "http://a.org/x", "<p>one</p>", "h", 1), (2, "http://A.org/x", "<p>one</p>", "h", 1), (2, "http://A.org/x", "<p>one</p>", "h", 1),
    (3, None, None, None, None), (4, "no scheme", "", "h", 1), (5, "ftp://b.com", "<p>\r\n\r\n</p>", "h", 1),
    (None, "http://b.com/ü?q#f", "<p>é</p>", "h", 1), (6, "http://b.com/\n", "<p>" + "long " * 200_000, "h", 1),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(ODD, PAGES)


def test_archives_give_back_every_page(spark, pages, odd):
    stored = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url", "html")
    for given in (pages, stored, pages.limit(0)):
        rows = [(r["page_id"], (r["html"] or "").encode()) for r in given.collect()]
        largest = {}
        for page_id, payload in rows:
            if page_id is not None:
                largest[payload] = max(page_id, largest.get(payload, page_id))
        expected = Counter()
        for page_id, payload in rows:
            original = largest.get(payload)
            revisit = original is not None and page_id != original
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            expected[(page_id, len(payload), digest, "revisit" if revisit else "response", original if revisit else None,
                      None if revisit else payload)] += 1
        found = warc.read_captures(warc.write_archives(given), given).drop("url").collect() if rows else []
        assert Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in found) == expected


def test_a_lookup_reads_one_address(spark, pages):
    folder = warc.write_archives(pages)
    asked = spark.createDataFrame([("http://a.org/x",), ("http://a.org/missing",)], "url string")
    assert sorted(r["page_id"] for r in warc.read_captures(folder, asked).collect()) == [1, 2, 2]


def test_an_address_with_many_captures_is_read_by_several_tasks(spark):
    n = 3 * warc.READ_ADDRESSES
    pages = spark.range(n).select(F.col("id").alias("page_id"), F.when(F.col("id") % 3 > 0, "http://a.org/x").alias("url"),
                                  F.col("id").cast("string").alias("html"))
    found = warc.read_captures(warc.write_archives(pages), pages)
    per_task = found.groupBy("url", F.spark_partition_id().alias("task")).agg(F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in per_task) == n and found.select("page_id").distinct().count() == n
    assert len([r for r in per_task if r["url"]]) > 1


def test_rules_and_reputation(spark, pages):
    bad = [(f"http://bad.net/{i}", 1) for i in range(40)] + [(f"http://good.net/{i}", 0) for i in range(400)]
    outcomes = spark.createDataFrame([*bad, ("http://once.net/", 1), (None, 0), ("http://x.io/", None)], "url string, bad int")
    asked = [
        ("http://www.Example.org/es/1", "block", "example.org/es/"), ("http://example.org/en/12?x", "block", "example.org/en/1"),
        ("http://example.org/en/2", "allow", "org/"), ("http://notexample.org/es/", "allow", "org/"),
        ("http://a.com/fr/", "allow", "com/fr/"), ("http://a.com/de/", "block", "com/de/"), ("http://a.com/de", "allow", None),
        ("http://bad.net/new", "block", None), ("http://good.net/new", "allow", None), ("http://once.net/new", "allow", None),
        (None, "allow", None), ("plain text", "allow", None),
    ]
    rows = spark.createDataFrame([(i, a[0]) for i, a in enumerate(asked)], "page_id long, url string")
    found = {r["page_id"]: (r["verdict"], r["rule"]) for r in url_filter.judge_urls(rows, outcomes).collect()}
    assert found == {i: a[1:] for i, a in enumerate(asked)}
    assert url_filter.judge_urls(pages, outcomes.limit(0)).count() == len(ODD)
    assert url_filter.judge_urls(pages.limit(0), outcomes).count() == 0


def test_sites_under_two_part_suffixes_have_their_own_reputation(spark):
    # Made-up outcomes: one bad site and many good ones under the same suffix, judged for hosts never seen before.
    for suffix in ("net", "co.uk", "com.au"):
        seen = [(f"http://h{i % 6}.bad.{suffix}/{i}", 1) for i in range(60)] + [(f"http://www.s{i % 20}.{suffix}/{i}", 0) for i in range(200)]
        asked = spark.createDataFrame([(1, f"http://new.bad.{suffix}/"), (2, f"http://new.s1.{suffix}/"), (3, f"http://{suffix}/")],
                                      "page_id long, url string")
        found = url_filter.judge_urls(asked, spark.createDataFrame(seen, "url string, bad int")).collect()
        assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "allow", 3: "allow"}, suffix


@pytest.mark.parametrize("url, host, path", [
    ("HTTP://Www.Ä.Org:80?q=/a", "www.Ä.org:80", ""), ("a://b://c/d#e", "b:", "//c/d"), ("x://", "", ""), ("//no.scheme/a", "", ""),
    ("http://u@h.com/a b\n/c?d", "u@h.com", "/a b\n/c"), ("", "", ""), (None, "", ""),
])
def test_host_and_path_of_odd_addresses(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))).first()
    assert tuple(row) == (host, path)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", ""),
    ("<body><header>Top</header><article><h1>Title</h1><p>One  &amp;\n two</p><br><p>Three</p></article>"
     "<div class=comments><p>Nice text, I like it</p></div><footer>End</footer>", "Title\nOne & two\nThree"),
    ("<p>cut <b>off", "cut off"),
    ("<script>var a = '<p>no</p>'</script><style>p{}</style><p>This is all that there is of the text on this page, "
     "and it is long enough to count.</p>",
     "This is all that there is of the text on this page, and it is long enough to count."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_short_blocks_follow_their_neighbours():
    prose = "This is a long block of the kind that has many of the words that all texts in the language have."
    page = f"<p>Short lead</p><p>{prose}</p><div><a href=/a>More</a></div><p>Legal</p>"
    assert html_text.main_text(page) == f"Short lead\n{prose}"


def test_pages_without_an_article_tag_give_the_same_text(spark, sf0001, odd):
    """The text of the article, taken apart by its tags alone, on the stored pages with the tag taken away."""
    compared = 0
    for folder in (sf0001, odd):
        for (page,) in spark.read.parquet(f"{folder}/pages.parquet").where("html IS NOT NULL").select("html").distinct().collect():
            parts = re.findall(r"(?s)<article>(.*?)</article>", page)
            if len(parts) != 1 or re.search(r"<(?!/?(?:p|b|i|em|strong|h[1-6]|br)\b)", parts[0]):
                continue
            lines = re.split(r"</?(?:p|h[1-6])\b[^>]*>", parts[0])
            lines = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br" in line else "", line)).split()) for line in lines]
            plain = page.replace("<article>", "<div>").replace("</article>", "</div>")
            assert html_text.main_text(plain).split() == "\n".join(line for line in lines if line).split()
            assert html_text.main_text(plain) == html_text.main_text(page)
            compared += 1
    assert compared > 20


def cosine_components(rows):
    """Links and components by comparing every pair."""
    usable = [i for i, (_, v, label) in enumerate(rows)
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links, root = Counter(), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, i in enumerate(usable):
        for j in usable[at + 1:]:
            a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
            if rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    smallest = {}
    for i, r in enumerate(rows):
        smallest[find(i)] = min(r[0], smallest.get(find(i), r[0]))
    return sorted((r[0], links[i], smallest[find(i)], r[0] == smallest[find(i)]) for i, r in enumerate(rows))


def test_embedding_links_equal_brute_force(spark, odd):
    stored = spark.read.parquet(f"{odd}/embeddings.parquet").selectExpr(
        "vec_id", "cast(embedding AS array<double>) AS embedding", "cast(label AS string) AS label")
    draw = np.random.default_rng(3)
    centre = draw.normal(size=8)
    near = [(10_000 + i, (centre + draw.normal(size=8) * 0.25).tolist(), "c") for i in range(120)]
    made_up = [(1, None, "a"), (2, [0.0, 0.0], "a"), (3, [1.0, None], "a"), (4, [1.0, float("nan")], "a"), (5, [1.0, 0.0], None),
               (6, [1.0, 0.0], "a"), (7, [2.0, 0.0], "a"), (8, [2.0, 0.0], "b"), (9, [1.0, 0.0, 0.0], "a"), (6, [1.0, 0.0], "a"),
               (11, [], "a")]
    schema = "vec_id long, embedding array<double>, label string"
    for rows in ([tuple(r) for r in stored.where("vec_id IS NOT NULL").collect()], near, made_up, []):
        found = embedding_join.link_embeddings(spark.createDataFrame(rows, schema))
        assert sorted(tuple(r) for r in found.collect()) == cosine_components(rows)


def test_large_cells_are_joined_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "TILE", 20)
    draw = np.random.default_rng(5)
    rows = [(i, (np.ones(6) + draw.normal(size=6) * 0.3).tolist(), "c") for i in range(150)]
    found = embedding_join.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert sorted(tuple(r) for r in found.collect()) == cosine_components(rows)


@pytest.mark.parametrize("top", [0, 5, 1 << 20, 1 << 61])
def test_elias_fano_reads_and_finds(top):
    draw = np.random.default_rng(top % 97)
    values = np.sort(draw.integers(0, top + 1, size=3000, dtype=np.uint64))
    coded = EliasFano.load(EliasFano.encode(values).buffers())
    assert (coded.get(np.arange(len(values))) == values).all()
    distinct = np.unique(values)
    coded = EliasFano.encode(distinct)
    asked = np.concatenate([distinct, distinct + np.uint64(1)])
    at = coded.find(asked, np.zeros(len(asked), np.int64), np.full(len(asked), len(distinct)))
    known = np.isin(asked, distinct)
    assert (at[~known] == -1).all() and (distinct[at[known]] == asked[known]).all()


def test_elias_fano_finds_within_a_long_run():
    values = np.concatenate([[3], 10**6 + np.arange(500), [10**9]]).astype(np.uint64)
    coded = EliasFano.encode(values)
    asked = np.append(values, np.array([0, 999_999, 1_000_500, 1 << 50], np.uint64))
    at = coded.find(asked, np.zeros(len(asked), np.int64), np.full(len(asked), len(values)))
    assert at.tolist() == [*range(len(values)), -1, -1, -1, -1]


def test_elias_fano_lookup_takes_no_pass_over_the_sequence():
    coded = EliasFano.encode(np.arange(1_000_000, dtype=np.uint64) * np.uint64(7))
    one = np.array([500_000])
    tracemalloc.start()
    try:
        assert coded.get(one) == 3_500_000 and coded.find(coded.get(one), one * 0, one * 2) == one
        assert tracemalloc.get_traced_memory()[1] < 20_000
    finally:
        tracemalloc.stop()
