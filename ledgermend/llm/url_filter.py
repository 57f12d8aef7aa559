"""URL filter: explicit rules first, then the reputation of the host.

Labelled page outcomes are counted per host. Few outcomes say little, so each host's share of bad pages is
shrunk to that of its registered domain, the domain's to that of its suffix, and the suffix's to that of all
pages, with beta-binomial priors. How strongly is estimated from how far the children of each parent differ.
A page is blocked only if even the lower bound of its host's posterior is above ``MAX_BAD_SHARE``.

``judge_pages`` takes the outcomes from document labels: the second part of a page's path is the id of the document
that it shows (``/en/7817``), and a document of low quality or a toxic one is a bad outcome of its host.

Defined results: a null address, or one without ``://``, has an empty host and path, fits no rule and is
judged by the share of all pages; without any outcomes nothing but the rules blocks; repeated rows are judged
alike; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.llm.storage import checkpointed, join_lookup

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645  # one-sided 95 %
# Second labels under which countries register sites, as in ``co.uk``: there the suffix has two parts.
SHARED_SECOND_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "mil", "ne", "net", "or", "org")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, in lower case."""
    host = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """A struct of the longest rule that fits and its verdict; null if none fits.

    A rule is a host and the beginning of a path. It fits that host and all its subdomains.
    """
    result = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        of_host, slash, beginning = rule.partition("/")
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(slash + beginning)
        result = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(result)
    return result


def _shrunk(children: DataFrame, parents: DataFrame, key: str, parent: str) -> DataFrame:
    """Posterior ``share`` and ``weight`` (outcomes and prior together) of each child.

    ``children`` has ``key, parent, n, bad`` and ``parents`` has ``parent, share``. The strength of the prior
    comes from the intra-class correlation of the parent's children, by the method of moments.
    """
    known = children.join(parents.select(parent, F.col("share").alias("prior")), parent)
    rate = F.when(F.col("n") > 0, F.col("bad") / F.col("n")).otherwise(F.col("prior"))
    noise = F.greatest(F.col("prior") * (1 - F.col("prior")), F.lit(1e-6))
    spread = known.groupBy(parent).agg(
        F.sum(F.col("n") * F.pow(rate - F.col("prior"), 2)).alias("between"),
        F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        (F.count(F.when(F.col("n") > 0, 1)) - 1).alias("free"), F.first(noise).alias("noise"))
    room = F.col("total") - F.try_divide("squares", "total") - F.col("free")
    correlation = F.when((F.col("free") > 0) & (room > 0),
                         (F.col("between") - F.col("noise") * F.col("free")) / (F.col("noise") * room)).otherwise(0.1)
    strength = spread.select(parent, (1 / F.greatest(F.least(correlation, F.lit(0.5)), F.lit(0.002)) - 1).alias("strength"))
    weight = F.col("n") + F.col("strength")
    return known.join(strength, parent).select(
        key, ((F.col("bad") + F.col("strength") * F.col("prior")) / weight).alias("share"), weight.alias("weight"))


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, bad_share, lower_bound`` for each of ``hosts``, from ``outcomes`` of ``url, bad`` (0 or 1)."""
    counts = outcomes.where(F.col("bad").isNotNull()).groupBy(host_of(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    labels = F.split("host", r"\.")
    before_last = F.try_element_at(labels, F.lit(-2))
    shared = (F.length(F.element_at(labels, -1)) == 2) & F.coalesce(before_last.isin(*SHARED_SECOND_LABELS), F.lit(False))
    suffix_parts = F.when(shared, 2).otherwise(1)

    def last(parts: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - parts + 1, F.lit(1)), parts), ".")

    level = checkpointed(
        hosts.select("host").union(counts.select("host")).distinct().join(counts, "host", "left")
        .select("host", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("bad", F.lit(0)).alias("bad"),
                last(suffix_parts + 1).alias("domain"), last(suffix_parts).alias("suffix"), F.lit(0).alias("root")))
    domains = level.groupBy("domain", "suffix", "root").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix", "root").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    root = suffixes.groupBy("root").agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1.0)).alias("share"))
    by_suffix = _shrunk(suffixes, root, "suffix", "root")
    by_domain = _shrunk(domains, by_suffix, "domain", "suffix")
    by_host = _shrunk(level, by_domain, "host", "domain")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return by_host.select("host", F.col("share").alias("bad_share"),
                          (F.col("share") - BOUND_DEVIATIONS * deviation).alias("lower_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``bad_share`` for each of ``pages``."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    reputation = checkpointed(host_reputation(parts.select("host").distinct(), outcomes)).withColumnRenamed("host", "of")
    match = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("lower_bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    return (
        join_lookup(parts, reputation, parts["host"] == reputation["of"], "left")
        .withColumn("match", match)
        .select("page_id", "host", "path", F.col("match")["rule"].alias("rule"),
                F.coalesce(F.col("match")["verdict"], learned).alias("verdict"), "bad_share")
    )


def judge_pages(spark: SparkSession, source: str) -> DataFrame:
    """Every page of ``source`` judged, with the labels of the documents that pages show as outcomes."""
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{source}/labels.parquet").select(
        "doc_id", F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0).alias("bad"))
    shown = F.regexp_extract(path_of(F.col("url")), r"^/[a-z]+/([0-9]{1,18})", 1)
    outcomes = pages.select("url", F.when(shown != "", shown).cast("long").alias("doc_id"))
    return judge_urls(pages, outcomes.join(labels, "doc_id").select("url", "bad"))
