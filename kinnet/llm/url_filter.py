"""URL filtering by rules and host lists held in Bloom filter cascades.

A rule names a host and the start of a path (``example.org/es/``) and fits that host and
its subdomains; the longest fitting rule decides. A URL without a rule is blocked when its
host or a parent domain is on the host list. Every lookup is a cascade of Bloom filters
built over all keys that the URLs of the corpus give, so answers are exact and the pages
are never joined or shuffled.

A null URL, or one without ``://``, has an empty host and path and is allowed. Repeated rows
are judged each for itself. Other columns pass through, except for those named host, path, rule
or verdict, which the results replace.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.llm.bloom_cascade import build_cascade
from kinnet.llm.exact_dedup import LOWER, UPPER
from kinnet.sources.tables import read_table

ALLOW_RULES = ("org/", "com/fr/")
BLOCK_RULES = ("example.org/es/", "example.org/en/1", "com/de/")
#: Words in a host name that put the host on the default list.
SPAM_WORDS = ("casino", "pills", "porn", "spam", "warez")


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``, both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url_col, r"^(?s:.*?)://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def spam_hosts(pages: DataFrame) -> DataFrame:
    """The ``key`` of every host in ``pages`` that has a spam word as a part of its name."""
    return (pages.where(F.col("host").rlike(rf"(^|[.-])({'|'.join(SPAM_WORDS)})([.-]|$)"))
            .select(F.col("host").alias("key")).distinct())


def url_keys(host: Column, path: Column, path_lengths: list[int], max_labels: int) -> Column:
    """All keys that could be listed for a URL: its host and parent domains, each followed
    by the path's first characters in every length that a listed key has."""
    labels = F.split(host, r"\.")
    first = F.greatest(F.lit(1), F.size(labels) - max_labels + 1)
    domains = F.transform(F.sequence(first, F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                      lambda s: s.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    return F.when(host != "", keys).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, allow: DataFrame, block: DataFrame, hosts: DataFrame,
               url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, the fitting ``rule`` (or null) and the ``verdict``.

    ``allow`` and ``block`` hold rules and ``hosts`` host names in a column ``key``.
    A key in both rule lists blocks.
    """
    lists = [x.select("key").where("key != ''") for x in (allow, block, hosts)]
    shapes = lists[0].union(lists[1]).union(lists[2]).select(
        F.length(F.regexp_extract("key", "/.*$", 0)).alias("n"),
        F.size(F.split(F.regexp_extract("key", "^[^/]*", 0), r"\.")).alias("labels"))
    lengths, labels = shapes.agg(F.sort_array(F.collect_set("n")), F.max("labels")).first()
    pages = with_host_and_path(pages, url_col)
    keys = url_keys(F.col("host"), F.col("path"), lengths or [0], labels or 1)
    corpus = pages.select(F.explode(keys).alias("key"))
    size = corpus.count()
    with ThreadPoolExecutor() as pool:  # small jobs, best run side by side
        allowed, blocked, listed = pool.map(lambda x: build_cascade(x, corpus, size), lists)
    fits = F.filter(F.col("_keys"), lambda k: allowed.contains(k) | blocked.contains(k))
    best = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    judged = pages.withColumn("_keys", keys).withColumn("rule", best)
    bad = F.when(F.col("rule").isNotNull(), blocked.contains(F.col("rule"))).otherwise(
        F.exists("_keys", lambda k: listed.contains(k)))
    return judged.withColumn("verdict", F.when(bad, "block").otherwise("allow")).drop("_keys")


def filter_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict and deciding rule for the URL of every page."""
    pages = read_table(spark, base_dir, "pages", "page_id", "url")
    rules = [spark.createDataFrame([(r,) for r in x], "key string") for x in (ALLOW_RULES, BLOCK_RULES)]
    return judge_urls(pages, *rules, spam_hosts(with_host_and_path(pages))).select(
        "page_id", "host", "path", "rule", "verdict")
