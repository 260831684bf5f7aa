"""Fetch health: feed verdicts, JSON answer shapes, endpoint probes, uptime, staleness
and per-run collection counts."""

from pyspark.sql import DataFrame, functions as F

from ..functions.jsonx import json_kind, strict_json
from ..functions.markup import rss_items_udf
from ..functions.text import head_chars, lower_contains_any
from ..vocabulary import (API_SOURCE, DEFAULT_KEYWORDS, FEED_PROBE_SOURCE, JSON_PROBE_SOURCE, JSON_PROFILE_KEYS,
                          NO_TITLE, PAGE_SOURCE, RSS_SOURCE, SAMPLE_TITLE_CHARS, SAMPLE_TITLES)
from .ingest import ATTEMPT_KEY, FETCH_KEY, feed_items, html_report_ingest, json_api_ingest


def _empty():
    return F.array().cast("array<string>")


def attempt_outcomes(responses: DataFrame, sources=(RSS_SOURCE, FEED_PROBE_SOURCE)) -> DataFrame:
    """Per feed fetch attempt: url, status, error, item count and sample titles.

    Bodies are parsed where they are read, so only the parsed facts are shuffled."""
    feeds = responses.where(F.col("source").isin(list(sources)))
    answered = (F.col("status") == 200) & F.col("error").isNull()
    df = feeds.select(*FETCH_KEY, "attempt", "url", "status", "error",
                      F.when(answered, rss_items_udf("body")).alias("items"), answered.alias("answered"))
    titles = F.transform(F.slice("items", 1, SAMPLE_TITLES),
                         lambda it: F.when(it["has_title"], head_chars(it["title"], SAMPLE_TITLE_CHARS))
                                     .otherwise(F.lit(NO_TITLE)))
    return df.select(*FETCH_KEY, "attempt", "url", "status", "error",
                     F.when(F.col("answered"), F.coalesce(F.size("items"), F.lit(0))).cast("int").alias("n_items"),
                     F.coalesce(F.when(F.col("answered"), titles), _empty()).alias("titles"))


def fetch_state(attempts: DataFrame) -> DataFrame:
    """Per fetch: url, first and retry status, and the highest attempt's outcome.
    Repeated copies of an attempt do not change any of these."""
    return attempts.groupBy(*FETCH_KEY).agg(
        F.min_by("url", "attempt").alias("url"),
        F.max(F.when(F.col("attempt") == 1, F.col("status"))).alias("first_status"),
        F.max(F.when(F.col("attempt") == 2, F.col("status"))).alias("retry_status"),
        F.max_by(F.struct("status", "error", "n_items", "titles"), F.col("attempt")).alias("last"))


def verdicts(state: DataFrame) -> DataFrame:
    """ok / empty / failed / error from the deciding (highest) attempt."""
    verdict = (F.when(F.col("last.error").isNotNull(), "error")
               .when(F.coalesce(F.col("last.status") != 200, F.lit(True)), "failed")
               .when(F.col("last.n_items") > 0, "ok").otherwise("empty"))
    return state.select(*FETCH_KEY, "url", "first_status", "retry_status", verdict.alias("verdict"),
                        F.col("last.n_items").alias("n_items"), F.col("last.titles").alias("sample_titles"))


def feed_health(responses: DataFrame, sources=(RSS_SOURCE, FEED_PROBE_SOURCE)) -> DataFrame:
    """Per feed fetch: first and retry status, verdict ok/empty/failed/error, item count
    and up to three sample titles."""
    return verdicts(fetch_state(attempt_outcomes(responses, sources)))


def json_profile(df: DataFrame) -> DataFrame:
    """Shape of each JSON answer: verdict, array length and leading keys (document order)."""
    df = df.withColumn("_v", strict_json("body"))
    v = F.col("_v")
    df = df.withColumn("_kind", json_kind(v))
    kind = F.col("_kind")
    ok = (F.col("status") == 200)
    first_text = F.get(F.from_json("body", "array<string>"), 0)
    first_is_obj = json_kind(F.try_variant_get(v, "$[0]", "variant")) == "object"
    verdict = (F.when(F.col("error").isNotNull(), "error")
               .when(F.coalesce(~ok, F.lit(True)), "failed")
               .when(kind == "invalid", "error")
               .when(kind == "array", "array").when(kind == "object", "object").otherwise("unexpected"))
    keys = (F.when(verdict == "array",
                   F.when(first_is_obj, F.slice(F.json_object_keys(first_text), 1, JSON_PROFILE_KEYS)).otherwise(_empty()))
            .when(verdict == "object", F.json_object_keys("body")).otherwise(_empty()))
    n_items = F.when(verdict == "array", F.json_array_length("body"))
    return df.withColumn("verdict", verdict).withColumn("n_items", n_items.cast("int")) \
             .withColumn("keys", F.coalesce(keys, _empty())).drop("_v", "_kind")


def json_shape_profile(responses: DataFrame, sources=(API_SOURCE, JSON_PROBE_SOURCE)) -> DataFrame:
    """Per JSON fetch attempt: array, object, unexpected, failed or error, with length and keys."""
    profiles = json_profile(responses.where(F.col("source").isin(list(sources))))
    return profiles.select(*ATTEMPT_KEY, "url", "status", "verdict", "n_items", "keys").dropDuplicates(ATTEMPT_KEY)


def endpoint_diagnosis(responses: DataFrame) -> DataFrame:
    """Every probe fetch of a feed or JSON endpoint with its statuses, verdict, item count
    and sample titles (feeds) or keys (JSON)."""
    probes = responses.where(F.col("role") == "probe")
    feeds = feed_health(probes, [FEED_PROBE_SOURCE]).select(
        *FETCH_KEY, "url", F.lit("feed").alias("kind"), "first_status", "retry_status", "verdict", "n_items",
        F.col("sample_titles").alias("samples"))
    profile = F.struct("url", "status", "verdict", "n_items", "keys")
    last = json_profile(probes.where(F.col("source") == JSON_PROBE_SOURCE)) \
        .groupBy(*FETCH_KEY).agg(F.max_by(profile, F.col("attempt")).alias("a")).select(*FETCH_KEY, "a.*")
    jsons = last.select(
        *FETCH_KEY, "url", F.lit("json").alias("kind"), F.col("status").alias("first_status"),
        F.lit(None).cast("int").alias("retry_status"), "verdict", "n_items", F.col("keys").alias("samples"))
    return feeds.unionByName(jsons)


def feed_uptime_daily(responses: DataFrame) -> DataFrame:
    """Per fetched address and day: fetches, successes, errors and success share; a
    fetch's outcome is its highest attempt."""
    last = responses.groupBy(*FETCH_KEY).agg(
        F.max_by(F.struct("url", "status", "error"), F.col("attempt")).alias("o"))
    ok = (F.col("o.status") == 200) & F.col("o.error").isNull()
    out = last.groupBy(F.col("o.url").alias("url"), F.to_date("run_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(F.col("o.error").isNotNull(), 1)).alias("errors"))
    return out.withColumn("uptime", F.col("ok") / F.col("fetches"))


def stale_feed_alert(responses: DataFrame, hours=24) -> DataFrame:
    """Addresses with no successful fetch in the ``hours`` before the latest run, or never."""
    last = responses.groupBy(*FETCH_KEY).agg(
        F.max_by(F.struct("url", "status", "error"), F.col("attempt")).alias("o"))
    ok = (F.col("o.status") == 200) & F.col("o.error").isNull()
    per_url = last.groupBy(F.col("o.url").alias("url")).agg(
        F.max("run_ts").alias("last_fetch"), F.max(F.when(ok, F.col("run_ts"))).alias("last_ok"))
    t = responses.agg(F.max("run_ts")).scalar()
    stale = F.col("last_ok").isNull() | (F.col("last_ok") < t - F.expr(f"INTERVAL {int(hours)} HOURS"))
    return per_url.where(stale).withColumn(
        "hours_stale", F.timestamp_diff("MICROSECOND", F.col("last_ok"), t) / 3.6e9)


def collection_summary(responses: DataFrame, keywords=DEFAULT_KEYWORDS, feed: DataFrame = None,
                       union: DataFrame = None) -> DataFrame:
    """Per run: feed entries seen, rows per collector before deduplication (zeros shown)
    and unique rows kept.

    One pass: every feed item (on topic or not), page row and API row is tagged with its
    collector rank, and a single aggregation per run counts entries, rows per collector
    and distinct URLs of kept rows (null URLs and '' URLs each count as one key). Give
    ``feed`` (``feed_items``) and ``union`` (``source_union``) where they are stored already."""
    feed = feed_items(responses) if feed is None else feed
    on_topic = lower_contains_any("title", keywords) | lower_contains_any("description", keywords)
    items = feed.select("run_ts", F.lit(1).alias("rank"), on_topic.alias("kept"), F.col("link").alias("url"))
    if union is None:
        pages = html_report_ingest(responses).select("run_ts", F.lit(2).alias("source_rank"), "url")
        api = json_api_ingest(responses, keywords).select("run_ts", F.lit(3).alias("source_rank"), "url")
        union = pages.unionByName(api)
    others = union.where("source_rank > 1").select("run_ts", F.col("source_rank").alias("rank"), F.lit(True).alias("kept"), "url")
    rows = items.unionByName(others)
    kept_url = F.when(F.col("kept"), F.col("url"))
    per_run = rows.groupBy("run_ts").agg(
        F.count(F.when(F.col("rank") == 1, 1)).alias("feed_entries"),
        F.count(F.when((F.col("rank") == 1) & F.col("kept"), 1)).alias("rss_rows"),
        F.count(F.when(F.col("rank") == 2, 1)).alias("page_rows"),
        F.count(F.when(F.col("rank") == 3, 1)).alias("api_rows"),
        (F.count_distinct(kept_url) + F.max(F.when(F.col("kept") & F.col("url").isNull(), 1).otherwise(0)))
        .alias("unique_rows"))
    runs = responses.select("run_ts").distinct()
    return runs.join(per_run, "run_ts", "left").select(
        "run_ts", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                    for c in ("feed_entries", "rss_rows", "page_rows", "api_rows", "unique_rows")])


def run_source_health(responses: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per run and collector: fetches, whether one was answered, rows given before deduplication
    and a verdict. Every run lists all collectors, so that a collector that never ran shows.

    ok: rows came; missing: no fetch; error: no fetch got an answer; empty: an answer of
    status 200 gave no rows; failed: any other status."""
    outcomes = responses.groupBy(*FETCH_KEY, "source").agg(
        F.max_by(F.struct("status", "error"), F.col("attempt")).alias("o"))
    answered = F.col("o.error").isNull()
    fetched = outcomes.groupBy("run_ts", "source").agg(
        F.count(F.lit(1)).alias("fetches"), F.bool_or(answered).alias("answered"),
        F.bool_or(answered & F.coalesce(F.col("o.status") == 200, F.lit(False))).alias("succeeded"))
    figures = {RSS_SOURCE: "rss_rows", PAGE_SOURCE: "page_rows", API_SOURCE: "api_rows"}
    given = collection_summary(responses, keywords).select("run_ts", F.inline(F.array(*[
        F.struct(F.lit(source).alias("source"), F.col(rows).alias("rows")) for source, rows in figures.items()])))
    verdict = (F.when(F.col("rows") > 0, "ok").when(F.col("fetches").isNull(), "missing")
               .when(~F.col("answered"), "error").when(F.col("succeeded"), "empty").otherwise("failed"))
    return given.join(fetched, ["run_ts", "source"], "left").select(
        "run_ts", "source", F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
        F.coalesce("answered", F.lit(False)).alias("answered"), "rows", verdict.alias("verdict"))
