"""Catalog operators: current records, links, isolated products, link statistics.

The catalog holds one row per crawl of a product. Every operator here starts
from the *current* record of each product, its latest crawl. That record is
picked with ``max_by``, so Spark keeps one record per product on the map side
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSTITUTE = 1  # also-viewed links
COMPLEMENT = 0  # also-bought links


def current_catalog(meta: DataFrame, *columns: str) -> DataFrame:
    """Each product's latest crawl, with ``columns`` (all when none given).

    Rows with the same ``asin`` and ``crawled_at`` are copies, so whichever
    one ``max_by`` keeps, the result is the same.
    """
    cols = list(columns) or [c for c in meta.columns if c != "asin"]
    keep = [c for c in cols if c not in ("asin", "crawled_at")]
    latest = (
        meta.groupBy("asin")
        .agg(F.max_by(F.struct(*keep, "crawled_at"), "crawled_at").alias("_r"))
    )
    out = ["asin"] + [F.col(f"_r.{c}").alias(c) for c in cols]
    return latest.select(*out)


def catalog_ids(meta: DataFrame) -> DataFrame:
    """Distinct product ids of the catalog."""
    return meta.select("asin").distinct()


def normalize_catalog(meta: DataFrame) -> DataFrame:
    """Id, brand and price of each product; a missing brand is '' and a missing price 0.0."""
    cur = current_catalog(meta, "brand", "price")
    return cur.select(
        "asin",
        F.coalesce("brand", F.lit("")).alias("brand"),
        F.coalesce("price", F.lit(0.0)).cast("double").alias("price"),
    )


def _non_empty(c: Column) -> Column:
    return F.when(F.size(c) > 0, c)


def related_lists(meta: DataFrame) -> DataFrame:
    """The also-viewed and also-bought lists of each product's current record.

    An empty list becomes null; order, repeats, self-links and unknown ids stay.
    """
    cur = current_catalog(meta, "related")
    return cur.select(
        "asin",
        _non_empty(F.col("related.also_viewed")).alias("also_viewed"),
        _non_empty(F.col("related.also_bought")).alias("also_bought"),
    )


def isolated_products(meta: DataFrame) -> DataFrame:
    """Products whose current record has no also-viewed and no also-bought link.

    Only outgoing links count: others may still point at an isolated product.
    """
    lists = related_lists(meta)
    return lists.where(F.col("also_viewed").isNull() & F.col("also_bought").isNull()).select("asin")


def links_from_related(cur: DataFrame) -> DataFrame:
    """Directed links (src, dst, type) from a table of (asin, related)."""
    viewed = cur.select(
        F.col("asin").alias("src"),
        F.explode(F.col("related.also_viewed")).alias("dst"),
        F.lit(SUBSTITUTE).alias("type"),
    )
    bought = cur.select(
        F.col("asin").alias("src"),
        F.explode(F.col("related.also_bought")).alias("dst"),
        F.lit(COMPLEMENT).alias("type"),
    )
    return (
        viewed.unionByName(bought)
        .where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
        .distinct()
    )


def product_links(meta: DataFrame) -> DataFrame:
    """One row per distinct (src, dst, type) link of the current catalog.

    Also-viewed ids give substitute links (1), also-bought ids complement
    links (0). Null ids and self-links are dropped; ``dst`` may be unknown to
    the catalog.
    """
    return links_from_related(current_catalog(meta, "related"))


def dangling_links(meta: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Links whose destination has no catalog row."""
    links = product_links(meta) if links is None else links
    ids = catalog_ids(meta).withColumnRenamed("asin", "dst")
    return links.join(ids, "dst", "left_anti").select("src", "dst", "type")


def reciprocal_links(meta: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Unordered product pairs linked in both directions.

    Each link is keyed by its ordered pair (smaller id first) and one
    aggregation per pair tells which directions exist, so no self-join of the
    link table is needed.
    """
    links = product_links(meta) if links is None else links
    fwd = F.col("src") < F.col("dst")
    keyed = links.select(
        F.least("src", "dst").alias("asin_a"),
        F.greatest("src", "dst").alias("asin_b"),
        fwd.alias("fwd"),
        (F.col("type") == SUBSTITUTE).alias("sub"),
    )
    per_pair = keyed.groupBy("asin_a", "asin_b").agg(
        F.max(F.col("fwd")).alias("has_fwd"),
        F.max(~F.col("fwd")).alias("has_bwd"),
        F.max(F.col("fwd") & F.col("sub")).alias("fwd_sub"),
        F.max(~F.col("fwd") & F.col("sub")).alias("bwd_sub"),
    )
    return per_pair.where("has_fwd AND has_bwd").select(
        "asin_a", "asin_b", (F.col("fwd_sub") & F.col("bwd_sub")).alias("both_substitute")
    )


def link_summary(meta: DataFrame) -> DataFrame:
    """One row: products, isolated share, substitute, complement and dangling links.

    The counts come from one aggregate over a tagged union of the inputs, so
    the single-row result needs no join of scalar tables.
    """
    ids = catalog_ids(meta)
    lists = related_lists(meta)
    links = product_links(meta)
    dangling_flag = links.join(
        ids.select(F.col("asin").alias("dst"), F.lit(True).alias("known")), "dst", "left"
    )
    tagged = (
        ids.select(F.lit("p").alias("kind"), F.lit(None).cast("int").alias("type"),
                   F.lit(False).alias("dangling"))
        .unionByName(
            lists.where(F.col("also_viewed").isNull() & F.col("also_bought").isNull())
            .select(F.lit("i").alias("kind"), F.lit(None).cast("int").alias("type"),
                    F.lit(False).alias("dangling"))
        )
        .unionByName(
            dangling_flag.select(F.lit("l").alias("kind"), "type",
                                 F.col("known").isNull().alias("dangling"))
        )
    )
    agg = tagged.agg(
        F.count_if(F.col("kind") == "p").alias("n_products"),
        F.count_if(F.col("kind") == "i").alias("n_isolated"),
        F.count_if((F.col("kind") == "l") & (F.col("type") == SUBSTITUTE)).alias("n_substitute"),
        F.count_if((F.col("kind") == "l") & (F.col("type") == COMPLEMENT)).alias("n_complement"),
        F.count_if((F.col("kind") == "l") & F.col("dangling")).alias("n_dangling"),
    )
    return agg.select(
        "n_products", "n_isolated",
        F.try_divide(F.col("n_isolated") * 100.0, F.col("n_products")).alias("pct_isolated"),
        "n_substitute", "n_complement", "n_dangling",
    )


def link_price_direction(meta: DataFrame) -> DataFrame:
    """Per link type: links between priced products, and how many point at a cheaper one.

    Both types always appear: the counts are taken in one pass with
    conditional aggregates and then unpivoted with ``stack``.
    """
    links = product_links(meta)
    prices = current_catalog(meta, "price").where(F.col("price") > 0)
    src_p = prices.select(F.col("asin").alias("src"), F.col("price").alias("src_price"))
    dst_p = prices.select(F.col("asin").alias("dst"), F.col("price").alias("dst_price"))
    priced = links.join(src_p, "src").join(dst_p, "dst")
    cheaper = F.col("dst_price") < F.col("src_price")
    agg = priced.agg(
        F.count_if(F.col("type") == 0).alias("n0"),
        F.count_if((F.col("type") == 0) & cheaper).alias("c0"),
        F.count_if(F.col("type") == 1).alias("n1"),
        F.count_if((F.col("type") == 1) & cheaper).alias("c1"),
    )
    rows = agg.selectExpr("stack(2, 0, n0, c0, 1, n1, c1) AS (type, n_links, n_dst_cheaper)")
    return rows.select(
        F.col("type").cast("int").alias("type"),
        F.col("n_links").cast("long").alias("n_links"),
        F.col("n_dst_cheaper").cast("long").alias("n_dst_cheaper"),
        F.try_divide(F.col("n_dst_cheaper").cast("double"), F.col("n_links")).alias("share_dst_cheaper"),
    )


def catalog_text(meta: DataFrame) -> DataFrame:
    """Each product's text fragment: ' ' + title, then ' ' + description.

    A part is added only when its length is above 0 (null counts as empty).
    Products with neither give no row. Nothing is trimmed.
    """
    cur = current_catalog(meta, "title", "description")

    def part(c: str) -> Column:
        return F.when(F.length(c) > 0, F.concat(F.lit(" "), F.col(c))).otherwise(F.lit(""))

    text = F.concat(part("title"), part("description"))
    return cur.select("asin", text.alias("text")).where(F.length("text") > 0)
