"""Properties: row counts, idempotent upserts with unique keys, partition independence."""

from collections import Counter

from pyspark.sql import functions as F

from epiflow.operators import clean, merge
from epiflow.operators.gazetteer import Gazetteer
from epiflow.schemas import CLEAN_COLUMNS
from epiflow.sources import tables

from .compare import norm


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_cleaning_keeps_row_count(spark, odd_dir):
    raw = tables.raw_reports(spark, odd_dir)
    assert clean.clean_reports(raw, tables.gazetteer(spark, odd_dir)).count() == raw.count()


def test_upsert_is_idempotent_and_keys_unique(spark, odd_dir):
    gaz = Gazetteer(tables.gazetteer(spark, odd_dir))
    cleaned = clean.clean_reports(tables.raw_reports(spark, odd_dir), gaz)
    once = merge.master_upsert(tables.master_prior(spark, odd_dir), cleaned, keep_order=True)
    batch = merge.with_order(cleaned, merge.order_key(1, name="source_file", pos="row_pos"))
    twice = merge.master_upsert(once, batch, keep_order=True)
    assert rows(once.select(*CLEAN_COLUMNS)) == rows(twice.select(*CLEAN_COLUMNS))
    per_url = once.groupBy("url").count()
    assert per_url.where(F.col("count") > 1).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    gaz = Gazetteer(tables.gazetteer(spark, odd_dir))
    raw = tables.read_table(spark, odd_dir, "raw_reports")
    master = tables.master_prior(spark, odd_dir)
    results = []
    for n in (1, 3, 7):
        cleaned = clean.clean_reports(raw.repartition(n), gaz)
        results.append(rows(merge.master_upsert(master.repartition(n), cleaned)))
    assert results[0] == results[1] == results[2]


def test_stream_order_key_makes_batches_commute(spark, odd_dir):
    gaz = Gazetteer(tables.gazetteer(spark, odd_dir))
    cleaned = clean.clean_reports(tables.raw_reports(spark, odd_dir), gaz, keep=("row_pos", "landed_at"))
    keyed = merge.with_order(cleaned, merge.order_key(1, landed="landed_at", name="source_file", pos="row_pos"))
    base = merge.with_order(tables.master_prior(spark, odd_dir), merge.order_key(0, pos="row_pos"))
    early = keyed.where(F.col("_order.pos") % 2 == 0)
    late = keyed.where(F.col("_order.pos") % 2 == 1)
    ab = merge.master_upsert(merge.master_upsert(base, early, keep_order=True), late)
    ba = merge.master_upsert(merge.master_upsert(base, late, keep_order=True), early)
    whole = merge.master_upsert(base, keyed)
    assert rows(ab) == rows(ba) == rows(whole)
