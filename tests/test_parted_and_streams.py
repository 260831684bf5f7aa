"""The master in parts, and streams that follow it by what each batch changes."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from epiflow.operators import analytics, clean, health, merge
from epiflow.operators.gazetteer import Gazetteer
from epiflow.plans import runs
from epiflow.schemas import CLEAN_COLUMNS
from epiflow.session import work_dir
from epiflow.sources import tables
from epiflow.sources.parted import PartedMaster
from epiflow.sources.sinks import MasterStore
from epiflow.streaming import feed_health, master

from .compare import diff, spark_rows


@pytest.fixture(params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_a_small_batch_rewrites_only_its_parts(spark, folder):
    prior, gazetteer = tables.master_prior(spark, folder), tables.gazetteer(spark, folder)
    raw = tables.raw_reports(spark, folder)
    store, root = PartedMaster(spark, work_dir(spark, "parted"), parts=8), work_dir(spark, "parted-runs")
    first = runs.daily_clean_and_upsert(raw, prior, gazetteer, store, root + "/a")
    whole = runs.daily_clean_and_upsert(raw, prior, gazetteer, MasterStore(spark, root + "/whole"), root + "/b").master
    assert spark_rows(first.master.select(*CLEAN_COLUMNS)) == spark_rows(whole.select(*CLEAN_COLUMNS))

    held, before = store.manifest(store.versions()[-1]), files(store.path)
    url = raw.where("url <> ''").agg(F.min("url")).first()[0]
    late = raw.where(F.col("url") == url).withColumns({"title": F.lit("A later title"), "source_file": F.lit("z")})
    second = runs.daily_clean_and_upsert(late, prior, gazetteer, store, root + "/c")
    now = store.manifest(store.versions()[-1])
    assert len([k for k in now if now[k] != held.get(k)]) == 1 and len(now) == len(held) > 1
    assert {p: t for p, t in files(store.path).items() if p in before} == before  # nothing that was there is touched
    assert second.master.where("title = 'A later title'").count() == 1 and second.master.count() == whole.count()
    assert store.read(store.versions()[-2]).where("title = 'A later title'").count() == 0


def test_an_empty_batch_and_an_empty_master(spark, folder):
    prior = tables.master_prior(spark, folder)
    store = PartedMaster(spark, work_dir(spark, "parted"), parts=4)
    for batch in (prior.limit(0), prior, prior.limit(0)):
        store.upsert(prior.limit(0), batch)
    assert store.read().count() == merge.blank_to_null(prior.select("url")).distinct().count()


def landed_files(spark, df, order, path, count):
    """Write ``df`` as ``count`` files' worth of rows that arrive one after the other."""
    bounds = df.agg(F.percentile_approx(F.unix_micros(F.col(order).cast("timestamp")), [k / count for k in range(1, count)])).first()[0]
    part = sum(((F.unix_micros(F.col(order).cast("timestamp")) > b).cast("int") for b in bounds), F.lit(0))
    for k in range(count):
        df.where(part == k).coalesce(1).write.mode("append").parquet(path)


def test_country_totals_follow_changes_and_survive_a_replay(spark, folder):
    root, raw = work_dir(spark, "totals-test"), tables.raw_reports(spark, folder)
    gazetteer, prior = tables.gazetteer(spark, folder), tables.master_prior(spark, folder)
    landed_files(spark, raw, "landed_at", root + "/landing", 3)
    result = master.incremental_master(spark, root + "/landing", gazetteer, prior, root + "/store", root + "/checkpoint",
                                       max_files_per_trigger=1, country_totals=True)
    cleaned = clean.clean_reports(raw, Gazetteer(gazetteer), keep=("row_pos", "landed_at"))
    keyed = merge.with_order(cleaned, merge.order_key(1, landed="landed_at", name="source_file", pos="row_pos"))
    want = spark_rows(analytics.cases_by_country(merge.master_upsert(prior, keyed)))
    found = spark_rows(master.read_country_totals(result))
    assert result.batches == 3 and found == want, diff(found, want)

    def no_full_read():
        raise AssertionError("the master was read whole")
    for epoch in (1, 2, 2):  # as after a stop in the middle of batch 1
        result.totals.apply(result.master.deltas.read(epoch), epoch, no_full_read)
    assert spark_rows(master.read_country_totals(result)) == want


def test_feed_health_counts_retries_of_later_batches(spark, folder):
    root, responses = work_dir(spark, "feed-test"), tables.responses(spark, folder)
    for attempt in (2, 1):  # every retry lands before its first attempt
        responses.where(F.col("attempt") == attempt).coalesce(1).write.mode("append").parquet(root + "/landing")
    store = feed_health.streaming_feed_health(spark, root + "/landing", root + "/store", root + "/checkpoint", max_files_per_trigger=1)
    want = health.feed_health(responses)
    assert len(store.versions()) == 2 and spark_rows(feed_health.read_feed_health(store)) == spark_rows(want)
    assert not any("state" in dirs for _, dirs, _ in os.walk(root + "/checkpoint"))
    assert feed_health.read_feed_health(MasterStore(spark, root + "/none")).count() == 0
