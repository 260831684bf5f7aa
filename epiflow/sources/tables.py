"""Landed input tables, read with their declared column types."""

from pyspark.sql import DataFrame, SparkSession, functions as F

RESPONSES = "responses"
RAW_REPORTS = "raw_reports"
RAW_FILES = "raw_files"
MASTER_PRIOR = "master_prior"
CURATED_RECORDS = "curated_records"
GAZETTEER = "gazetteer"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def responses(spark, tables_dir):
    return read_table(spark, tables_dir, RESPONSES)


def raw_reports(spark, tables_dir):
    return read_table(spark, tables_dir, RAW_REPORTS)


def raw_files(spark, tables_dir):
    return read_table(spark, tables_dir, RAW_FILES)


def master_prior(spark, tables_dir):
    return read_table(spark, tables_dir, MASTER_PRIOR)


def curated_records(spark, tables_dir):
    return read_table(spark, tables_dir, CURATED_RECORDS)


def gazetteer(spark, tables_dir):
    return read_table(spark, tables_dir, GAZETTEER).select(
        F.col("priority").cast("int"), "alias", "country")
