"""Small hand-made inputs with expected values written out, sink reruns, and what JSON jobs shuffle.

All report texts and addresses are made up for these tests."""

import re
from datetime import date, datetime

from epiflow import jobs
from epiflow.operators import audit, health, ingest
from epiflow.session import work_dir
from epiflow.sources import sinks, tables

RAW = ("source string, title string, summary string, url string, published_date string, collected_at string, confirmed_cases long, "
       "confirmed_deaths long, country string, state_province string, strain string, data_type string, run_ts timestamp_ntz, row_pos long")


def raw_rows(spark, *rows):
    return spark.createDataFrame([("S", t, None, t, None, None, None, None, None, None, None, None, run, k)
                                  for k, (t, run) in enumerate(rows)], RAW)


def test_keyword_filter_takes_columns_and_keywords(spark):
    df = spark.createDataFrame([("Plague", None), (None, "a PLAGUE year"), ("x", "y"), (None, None)], "title string, note string")
    assert ingest.keyword_filter(df, ["title"], ["plague"]).count() == 1
    assert ingest.keyword_filter(df, ["title", "note"], ["plague", "y"]).count() == 3


def test_unparsed_dates(spark):
    df = spark.createDataFrame([("a", "2026-01-02"), ("a", "soon"), ("a", ""), ("a", None), (None, "9 Mar 2025")],
                               "source string, published_date string")
    assert {tuple(r) for r in audit.unparsed_date_audit(df).collect()} == {("a", 4, 1, 2), (None, 1, 0, 0)}


def test_first_seen_lag(spark):
    one, two = datetime(2026, 1, 5, 23), datetime(2026, 1, 6)
    df = spark.createDataFrame([("u", one, "2026-01-07"), ("u", one, "3 Jan 2026"), ("u", one, None), ("u", two, "2025-01-01"),
                                ("v", one, "soon"), ("v", two, "2026-01-01"), ("", one, None), (None, one, None)],
                               "url string, run_ts timestamp_ntz, published_date string")
    assert {tuple(r) for r in audit.report_first_seen_lag(df).collect()} == {("u", one, date(2026, 1, 3), 2), ("v", one, None, None)}


def test_run_source_health(spark, tables_dir):
    run = datetime(2026, 1, 5, 23)
    df = spark.createDataFrame([(run, "WHO_DON", "primary", "u", 1, 1, 500, None, None), (run, "WHO_DON", "primary", "u", 1, 2, 200, "<h1>x</h1>", None),
                                (run, "CDC_API", "primary", "a", 2, 1, None, None, "timeout")],
                               "run_ts timestamp_ntz, source string, role string, url string, fetch_seq long, attempt int, status int, body string, error string")
    assert {tuple(r)[1:] for r in health.run_source_health(df).collect()} == {
        ("WHO_RSS", 0, False, 0, "missing"), ("WHO_DON", 1, True, 1, "ok"), ("CDC_API", 1, False, 0, "error")}
    runs = tables.responses(spark, tables_dir).select("run_ts").distinct().count()
    assert jobs.run_source_health(spark, tables_dir).count() == 3 * runs


def test_a_second_write_replaces_only_its_own_hour(spark):
    path = work_dir(spark, "hours")
    early, late = datetime(2026, 1, 5, 22, 10), datetime(2026, 1, 5, 23, 10)
    sinks.raw_hourly_sink(raw_rows(spark, ("a", early), ("b", late)), path)
    sinks.raw_hourly_sink(raw_rows(spark, ("c", late)), path)
    sinks.raw_hourly_sink(raw_rows(spark, ("d", late)).where("false"), path)
    assert sorted(r.title for r in sinks.read_hourly(spark, path).collect()) == ["a", "c"]


def test_a_second_write_replaces_only_its_own_date(spark):
    path = work_dir(spark, "dates")
    for day, title in (("2026-01-01", "a"), ("2026-01-02", "b"), ("2026-01-02", "c")):
        sinks.daily_snapshot_sink(spark.createDataFrame([(title,)], "title string"), path, day)
    assert sorted(r.title for r in spark.read.parquet(path).collect()) == ["a", "c"]


def test_response_bodies_are_never_shuffled(spark, tables_dir):
    for job in (jobs.first_n_per_response, jobs.record_keyword_filter, jobs.field_filter, jobs.json_shape_profile,
                jobs.endpoint_diagnosis, jobs.fallback_select, jobs.feed_uptime_daily, jobs.stale_feed_alert):
        query = job(spark, tables_dir)._jdf.queryExecution()
        plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(query, "formatted")
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        assert moved and not any("body#" in m for m in moved), job.__name__
