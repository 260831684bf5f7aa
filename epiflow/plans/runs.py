"""End-to-end batch runs.

Each run materialises its central intermediate once -- with ``checkpoint()`` (written
to the shared ``spark.checkpoint.dir``) or as the snapshot it must write anyway -- so
the later writes and figures read it instead of recomputing the parse and clean, and a
lost executor recomputes from that copy rather than from the landed payloads.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators.analytics import master_summary
from ..operators.clean import clean_reports
from ..operators.curated import curated_load, curated_upsert
from ..operators.gazetteer import Gazetteer
from ..operators.health import collection_summary
from ..operators.history import master_changes, state_history
from ..operators.ingest import collected_rows, feed_items, source_union
from ..operators.merge import upsert_stats
from ..sources.csv_files import csv_records, file_load_stats, raw_conform, skipped_files
from ..sources.sinks import MasterStore, daily_snapshot_sink, raw_hourly_sink, read_daily
from ..vocabulary import DEFAULT_AS_OF, DEFAULT_KEYWORDS


@dataclass
class CollectionRun:
    rows: DataFrame
    summary: DataFrame


@dataclass
class CleanRun:
    master: DataFrame
    version: int
    summary: DataFrame
    dedup: DataFrame
    cleaned: DataFrame
    load_stats: DataFrame = None
    skipped: DataFrame = None


def _report(df: DataFrame, report_path: str, name: str) -> DataFrame:
    """Write a run's figures as a small Parquet table and return them read back."""
    if report_path is None:
        return df
    path = f"{report_path.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def hourly_collection(responses: DataFrame, landing_path: str, keywords=DEFAULT_KEYWORDS,
                      fmt: str = "parquet", report_path: str = None) -> CollectionRun:
    """Turn each run's fetches into raw rows (first row per URL), land each hour's
    snapshot (a later run in the hour replaces it; an empty run changes nothing) and
    report per-run counts (written to ``report_path`` when given)."""
    feed = feed_items(responses).checkpoint()
    union = source_union(responses, keywords, feed).checkpoint()
    rows = collected_rows(union).checkpoint()
    raw_hourly_sink(rows, landing_path, fmt, gathered=True)
    summary = _report(collection_summary(responses, keywords, feed, union), report_path, "collection_summary")
    return CollectionRun(rows=rows, summary=summary)


def _clean_and_upsert(cleaned: DataFrame, master: DataFrame, store: MasterStore, snapshot_path: str,
                      run_date: str, report_path: str = None) -> CleanRun:
    # The day's snapshot is written once and read back as the upsert's input: it cuts
    # the lineage (a lost executor re-reads the snapshot instead of re-cleaning) without
    # writing the cleaned rows a second time. The snapshot stores '' as null, as the
    # upsert does anyway.
    daily_snapshot_sink(cleaned, snapshot_path, run_date)
    cleaned = read_daily(cleaned.sparkSession, snapshot_path, run_date).drop("snapshot_date")
    version = store.upsert(master, cleaned)
    new_master = store.read(version)
    return CleanRun(master=new_master, version=version,
                    summary=_report(master_summary(new_master), report_path, "master_summary"),
                    dedup=_report(upsert_stats(master, cleaned), report_path, "dedup_stats"), cleaned=cleaned)


def daily_clean_and_upsert(raw: DataFrame, master: DataFrame, gazetteer, store: MasterStore,
                           snapshot_path: str, run_date: str = DEFAULT_AS_OF, report_path: str = None) -> CleanRun:
    """Clean every landed raw row, snapshot them under the run date, upsert them into
    the master (last write per URL wins) as a new version, and report figures.

    With a ``PartedMaster`` as ``store`` a run rewrites only the parts of the master that it touches."""
    cleaned = clean_reports(raw, Gazetteer(gazetteer) if not isinstance(gazetteer, Gazetteer) else gazetteer)
    return _clean_and_upsert(cleaned, master, store, snapshot_path, run_date, report_path)


def csv_clean_and_upsert(raw_files: DataFrame, master: DataFrame, gazetteer, store: MasterStore,
                         snapshot_path: str, run_date: str = DEFAULT_AS_OF, report_path: str = None) -> CleanRun:
    """The daily run over landed raw CSV files: read readable files by header, clean,
    snapshot and upsert; also lists skipped files and per-file load figures."""
    records = csv_records(raw_files).checkpoint()
    raw = raw_conform(records).withColumnRenamed("file_name", "source_file")
    gaz = Gazetteer(gazetteer) if not isinstance(gazetteer, Gazetteer) else gazetteer
    run = _clean_and_upsert(clean_reports(raw, gaz), master, store, snapshot_path, run_date, report_path)
    run.load_stats = _report(file_load_stats(records), report_path, "file_load_stats")
    run.skipped = _report(skipped_files(records), report_path, "skipped_files")
    return run


def curated_seed_publish(records: DataFrame, master: DataFrame, store: MasterStore, side_copy_path: str,
                         as_of=DEFAULT_AS_OF) -> CleanRun:
    """Conform hand-entered records, save them as a CSV side copy and overlay them on
    the master in entry order (the last entry per URL wins) as a new version."""
    conformed = curated_load(records, as_of).checkpoint()
    conformed.drop("entry_seq").write.mode("overwrite").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        emptyValue="").csv(side_copy_path)
    version = store.write(curated_upsert(master, conformed))
    new_master = store.read(version)
    return CleanRun(master=new_master, version=version, summary=master_summary(new_master),
                    dedup=upsert_stats(master, conformed), cleaned=conformed)


def publish_history(raw: DataFrame, gazetteer, path: str) -> DataFrame:
    """Archive every state that each report had in the master as the table ``path``, and return it."""
    cleaned = clean_reports(raw, gazetteer, keep=("row_pos", "landed_at"))
    state_history(cleaned).write.mode("errorifexists").parquet(path)
    return raw.sparkSession.read.parquet(path)


def publish_changes(old: DataFrame, new: DataFrame, path: str) -> DataFrame:
    """Write what a run changed in the master as the table ``path``, and return it."""
    master_changes(old, new).write.mode("errorifexists").parquet(path)
    return old.sparkSession.read.parquet(path)
