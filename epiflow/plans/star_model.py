"""The master as a star model for BI tools: one fact table whose keys lead to small tables of places,
strains, sources and days, which a dashboard offers as filters.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

# The columns of the master that each table's key stands for.
DIMENSIONS = {"place": ("country", "state_province"), "strain": ("strain",), "source": ("source", "data_type")}


@dataclass
class StarModel:
    """The stored tables, read back."""
    facts: DataFrame
    place: DataFrame
    strain: DataFrame
    source: DataFrame
    day: DataFrame


def real_day(text: str):
    """A date written yyyy-MM-dd that the calendar has, else null."""
    return F.when(F.col(text).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(text).try_cast("date"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_star_model(master: DataFrame, path: str) -> StarModel:
    """Write the star model of ``master`` (clean columns and row_pos) below ``path``.

    The fact table has a row for every row of the master: row_pos, day, the three keys and both counts. Values are told apart
    exactly; null is a value of its own and differs from ''. Keys hold within one published model. The day table runs from
    the facts' first day to their last without gaps, and is empty if no report has a day."""
    rows, tables = master.withColumn("day", real_day("published_date")), {}
    for name, columns in DIMENSIONS.items():
        key = f"{name}_key"
        # Stored before it is joined, so that facts and filters see the same keys whatever is computed again.
        table = tables[name] = _stored(master.select(*columns).distinct().withColumn(key, F.monotonically_increasing_id()), f"{path}/{name}")
        of_key = table.select(F.col(key), *[F.col(c).alias(f"of_{c}") for c in columns])
        same = F.lit(True)
        for c in columns:
            same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
        rows = rows.join(of_key, same).drop(*[f"of_{c}" for c in columns])
    facts = _stored(rows.select("row_pos", "day", *[f"{name}_key" for name in DIMENSIONS], "confirmed_cases", "confirmed_deaths"), f"{path}/facts")
    days = facts.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    days = days.select("day", F.year("day").alias("year"), F.month("day").alias("month"), F.date_trunc("week", "day").cast("date").alias("week"))
    return StarModel(facts, day=_stored(days, f"{path}/day"), **tables)
