"""Streaming jobs: the final tables equal the batch results, and a stop and
restart loses and repeats nothing."""

import os
import time

import pandas as pd
import pyarrow.parquet as pq

from kinnet.operators import catalog as cat
from kinnet.operators import text as txt
from kinnet.plans.stream_jobs import stream_review_volume_watermark_job
from kinnet.streaming import catalog as sc
from kinnet.streaming import reviews as sr


def split_table(base, name, out_dir, parts):
    """Write one table as several files so the stream sees several batches."""
    os.makedirs(out_dir, exist_ok=True)
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    n = table.num_rows
    step = -(-n // parts)
    # later rows first, so older crawls arrive after newer ones
    for i, start in enumerate(reversed(range(0, n, step))):
        os.makedirs(os.path.join(out_dir, f"{name}.parquet"), exist_ok=True)
        pq.write_table(table.slice(start, step), os.path.join(out_dir, f"{name}.parquet", f"part-{i:03d}.parquet"))


def rows(df):
    return sorted(map(str, (tuple(r) for r in df.collect())))


def stopped_and_resumed(start):
    """Runs a stream one file at a time, stopped after its first batch and started again."""
    first = start(available_now=False)
    deadline = time.time() + 120
    while (first.lastProgress is None or first.lastProgress.get("batchId", -1) < 0) and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    start(available_now=True).awaitTermination()


def test_catalog_upserts_resume(spark, sf001, scratch):
    split_table(sf001, "product_meta", f"{scratch}/in", 4)
    table = f"{scratch}/catalog"
    assert sc.read_catalog(spark, table).count() == 0
    stopped_and_resumed(lambda available_now: sc.start_catalog_upserts(
        spark, f"{scratch}/in", table, f"{scratch}/ckpt", 1, available_now))
    meta = spark.read.parquet(os.path.join(sf001, "product_meta.parquet"))
    want = cat.current_catalog(meta, *sc.CATALOG_COLUMNS[1:])
    assert rows(sc.read_catalog(spark, table)) == rows(want.select(*sc.CATALOG_COLUMNS))
    # No batch holds more than the products that came with it, and merging rows again changes nothing.
    assert meta.select("asin").distinct().count() <= spark.read.parquet(table).count() <= meta.count()
    sc.merge_catalog(meta.limit(100), table)
    assert rows(sc.read_catalog(spark, table)) == rows(want.select(*sc.CATALOG_COLUMNS))


def test_link_updates_resume(spark, sf001, scratch):
    split_table(sf001, "product_meta", f"{scratch}/in", 3)
    assert sc.read_links(spark, f"{scratch}/links").count() == 0
    stopped_and_resumed(lambda available_now: sc.start_link_updates(
        spark, f"{scratch}/in", f"{scratch}/links", f"{scratch}/ckpt", 1, available_now))
    want = cat.product_links(spark.read.parquet(os.path.join(sf001, "product_meta.parquet")))
    assert rows(sc.read_links(spark, f"{scratch}/links").select(*want.columns)) == rows(want)


def test_review_term_counts_resume(spark, sf001, scratch):
    split_table(sf001, "product_reviews", f"{scratch}/in", 3)
    stops = spark.read.parquet(os.path.join(sf001, "stop_words.parquet"))
    assert sr.read_term_counts(spark, f"{scratch}/counts").count() == 0
    stopped_and_resumed(lambda available_now: sr.start_review_term_counts(
        spark, f"{scratch}/in", stops, f"{scratch}/counts", f"{scratch}/ckpt", 1, available_now))
    reviews = spark.read.parquet(os.path.join(sf001, "product_reviews.parquet"))
    want = txt.fragment_term_counts(txt.review_text_fragments(reviews), stops).select("asin", "term", "count")
    assert rows(sr.read_term_counts(spark, f"{scratch}/counts")) == rows(want)
    # A batch that runs again replaces what it wrote before.
    again = spark.read.parquet(f"{scratch}/in/product_reviews.parquet/part-000.parquet")
    for _ in range(2):
        sr.add_term_counts(again, stops, f"{scratch}/counts", 9)
    more = want.unionByName(txt.fragment_term_counts(txt.review_text_fragments(again), stops).select("asin", "term", "count"))
    assert sr.read_term_counts(spark, f"{scratch}/counts").agg({"count": "sum"}).first() == more.agg({"count": "sum"}).first()


def test_closed_days_of_review_volume(spark, sf001, scratch):
    job = stream_review_volume_watermark_job(spark, sf001, scratch)
    reviews = pq.read_table(os.path.join(sf001, "product_reviews.parquet")).to_pandas()
    want = reviews.groupby([reviews.review_time.dt.date, "asin"]).size()
    got = {(r.day, r.asin): r.n_reviews for r in job.collect()}
    close = (reviews.review_time.max() - pd.Timedelta(days=30)).date()
    assert got == {k: n for k, n in want.items() if k[0] < close}


def test_removed_links_disappear(spark, scratch):
    from datetime import datetime

    from kinnet.streaming.catalog import read_links, update_links

    schema = ("asin string, crawled_at timestamp, "
              "related struct<also_viewed:array<string>,also_bought:array<string>,bought_together:array<string>>")
    for day, links in ((1, ["b"]), (2, [])):
        batch = spark.createDataFrame([("a", datetime(2014, 1, day), (links, None, None))], schema)
        update_links(batch, f"{scratch}/links", day - 1)
        assert [r.dst for r in read_links(spark, f"{scratch}/links").collect()] == links
