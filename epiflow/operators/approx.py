"""Sketch-based summaries of the raw history: distinct URLs, summary lengths, heavy URLs.

Sketches merge map-side, so each group costs one small buffer per task whatever its
size, and no URL or text is shuffled.
"""

from math import ceil

from pyspark.sql import DataFrame, Window, functions as F

# HLL sketch size: 2^14 buckets, about 0.8% relative error; below a few hundred
# distinct values the sketch holds exact hash coupons, so small counts are exact.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# A URL with more than this share of the rows is always listed.
HEAVY_SHARE = 0.02


def approx_daily_distinct_reports(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (day of run, source): exact rows and an HLL estimate of distinct URLs."""
    out = raw.groupBy(F.to_date("run_ts").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        # the sketch skips empty strings, so each URL is prefixed: '' stays a distinct value
        F.hll_sketch_agg(F.concat(F.lit("u:"), F.col("url")), lg_k).alias("_sketch"))
    return out.select("day", "source", "exact_rows",
                      F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("long").alias("approx_urls"))


def approx_summary_length_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per source: rows with a summary and approximate 50th, 90th and 99th percentile
    of summary length in characters."""
    df = raw.where(F.col("source").isNotNull() & F.col("summary").isNotNull()) \
            .select("source", F.char_length("summary").alias("len"))
    out = df.groupBy("source").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return out.select("source", "n", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def approx_top_report_urls(raw: DataFrame, k: int = 20, share: float = HEAVY_SHARE) -> DataFrame:
    """Every URL with more than ``share`` of the raw rows, filled up to ``k`` URLs with the next
    heaviest, and their row counts.

    Counting per URL combines map-side (one partial count per URL per task), and the
    top is taken per partition before the final merge, so the hottest URL never
    gathers its rows in one place. Counts are exact, which is within any error bound."""
    rows = raw.where(F.col("url").isNotNull())
    heaviest_first = [F.col("est_rows").desc(), F.col("url")]
    # fewer than 1 / share URLs can exceed the share, so the window sees that many rows at most
    top = rows.groupBy("url").agg(F.count(F.lit(1)).alias("est_rows")).orderBy(*heaviest_first).limit(max(k, ceil(1 / share)))
    ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(*heaviest_first)))
    return ranked.crossJoin(F.broadcast(rows.agg(F.count(F.lit(1)).alias("_total")))) \
        .where((F.col("_rank") <= k) | (F.col("est_rows") > share * F.col("_total"))).select("url", "est_rows")
