"""Raw CSV snapshot files, landed as (file_name, landed_at, content) rows.

Each file is parsed once on an executor (``mapInPandas``), emitting one row per data
record; columns are then bound by header name with Spark expressions, so files with
reordered, missing or extra columns land in the right place.
"""

from pyspark.sql import DataFrame, functions as F

from ..functions.counts import whole_number
from ..functions.markup import CSV_ROWS, csv_file_rows
from ..schemas import RAW_COLUMNS
from ..vocabulary import RAW_ABSENT_DEFAULTS

COUNT_COLUMNS = ("confirmed_cases", "confirmed_deaths")


def csv_records(raw_files: DataFrame) -> DataFrame:
    """(file_name, status, header, row_pos, fields) for every data record; files with no
    data record (empty, not UTF-8 or header-only) appear once with a null row_pos."""
    return raw_files.select("file_name", "content").mapInPandas(csv_file_rows, CSV_ROWS)


def _field(name):
    pos = F.array_position("header", name).cast("int")
    return F.when(pos > 0, F.nullif(F.try_element_at("fields", pos), F.lit("")))


def _present(name):
    return F.array_contains("header", name)


def raw_csv_scan(raw_files: DataFrame, records: DataFrame = None) -> DataFrame:
    """One row per data record of every readable file: file_name, row_pos and the twelve
    raw columns bound by header name (null when the header lacks a column). Counts are
    read as decimal numbers and kept when whole and within a long."""
    records = csv_records(raw_files) if records is None else records
    rows = records.where(F.col("row_pos").isNotNull())
    cols = []
    for c in RAW_COLUMNS:
        v = _field(c)
        cols.append((whole_number(v) if c in COUNT_COLUMNS else v).alias(c))
    return rows.select("file_name", "row_pos", *cols)


def raw_conform(records: DataFrame) -> DataFrame:
    """Project CSV records of any header onto the twelve raw columns: as raw_csv_scan,
    plus the default of every column absent from the file's header ('Unknown' for
    source, strain and data_type; '' for title, summary, url and both dates; null
    otherwise). A present but empty field stays null; extra columns are dropped."""
    rows = records.where(F.col("row_pos").isNotNull())
    cols = []
    for c in RAW_COLUMNS:
        v = _field(c)
        if c in COUNT_COLUMNS:
            v = whole_number(v)
        if c in RAW_ABSENT_DEFAULTS:
            v = F.when(_present(c), v).otherwise(F.lit(RAW_ABSENT_DEFAULTS[c]))
        cols.append(v.alias(c))
    return rows.select("file_name", "row_pos", *cols)


def file_load_stats(records: DataFrame) -> DataFrame:
    """Per file: status, data rows and header fields (null unless loaded)."""
    per_file = records.groupBy("file_name").agg(
        F.first("status").alias("status"),
        F.count("row_pos").alias("n_rows"),
        F.max(F.size("header")).alias("n_columns"))
    loaded = F.col("status") == "loaded"
    return per_file.select("file_name", "status",
                           F.when(loaded, F.col("n_rows")).alias("n_rows"),
                           F.when(loaded, F.col("n_columns")).cast("int").alias("n_columns"))


def skipped_files(records: DataFrame) -> DataFrame:
    """Files that were not loaded, with the reason."""
    return records.where(F.col("status") != "loaded").select("file_name", F.col("status").alias("reason")).distinct()
