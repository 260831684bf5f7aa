"""Surveillance records by what they say: one row per real record, weekly case counts, and an estimate of
what recent weeks will reach.

The address of a record only tells its position in an answer, which changes from run to run. Here a record is
known by its disease, group, state, period and sex instead.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.counts import whole_number
from ..functions.dates import iso_day
from ..functions.jsonx import json_kind, strict_json
from ..functions.text import title_case, ustrip
from .clean import date_normalize, is_surveillance

# Fields of a record and the columns they become.
FIELDS = {"disease": "disease", "group": "cdc_group", "state": "cdc_state", "start_date": "cdc_start_date",
          "end_date": "cdc_end_date", "sex": "cdc_sex", "data_as_of": "cdc_data_as_of"}
IDENTITY = ["disease", "cdc_group", "cdc_state", "cdc_start_date", "cdc_end_date", "cdc_sex"]
PLACE = ["disease", "cdc_group", "cdc_state", "day"]
ALL_SEXES = "all sexes"


def _computed(df: DataFrame) -> DataFrame:
    """``df`` with its columns computed here. A filter on a plain column is moved to where the rows are read and
    computes there again all that the column is made of, such as the parsed record."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def record_rows(raw: DataFrame) -> DataFrame:
    """The records carried by raw surveillance rows: their fields stripped, '' as null, dates normalised, and cases,
    with run_ts, source_file and row_pos. Rows whose summary is not exactly one JSON object are left out."""
    rows = raw.where(is_surveillance()).select("run_ts", "source_file", "row_pos", strict_json("summary").alias("record"))
    rows = _computed(rows).where(json_kind("record") == "object")
    field = lambda name: F.try_variant_get("record", f"$.{name}", "string")
    rows = rows.select("run_ts", "source_file", "row_pos", field("count").alias("count"), *[field(k).alias(c) for k, c in FIELDS.items()])
    rows = rows.withColumns({c: F.nullif(ustrip(c), F.lit("")) for c in FIELDS.values()})
    return date_normalize(rows, ["cdc_start_date", "cdc_end_date", "cdc_data_as_of"]) \
        .withColumn("cases", whole_number("count")).drop("count")


def _identity() -> list[Column]:
    return [F.lower(c).alias(f"same_{c}") for c in IDENTITY]


def latest_records(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per record, and per value of ``keys``, from ``record_rows``: the values of its last row by (source_file,
    row_pos), nulls included, with its first and last run. Records are equal when their identity is, ignoring case."""
    kept = rows.groupBy(*keys, *_identity()).agg(
        F.max_by(F.struct(*FIELDS.values(), "cases"), F.struct("source_file", "row_pos")).alias("last"),
        F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"))
    return kept.select(*keys, "last.*", "first_run", "last_run")


def record_master(raw: DataFrame) -> DataFrame:
    """One row per real surveillance record, the last version winning."""
    return latest_records(record_rows(raw))


def _start_day(start="cdc_start_date") -> Column:
    return iso_day(F.substring(start, 1, 10))


def weekly_curve(records: DataFrame, *keys: str, group: str = "hanta") -> DataFrame:
    """Cases per state and week (and ``keys``) from ``latest_records``, each case counted once.

    Of records that differ only in their end the one seen last counts, then the one with most cases. A record for
    all sexes includes those for one sex, which are added up only where it is missing.

    Records with a ``day`` have their identity in lower case and a ``state`` for display already. When all records of
    a place and day lie in one partition, only the sums of each week are shuffled."""
    rows = records if "day" in records.columns else records.withColumns(
        {"state": title_case("cdc_state"), "day": _start_day(), **{c: F.lower(c) for c in ("disease", "cdc_group", "cdc_state", "cdc_sex")}})
    rows = rows.where(F.lower("cdc_group").contains(group) & F.col("cases").isNotNull() & F.col("day").isNotNull())
    by_sex = rows.groupBy(*keys, *PLACE, "cdc_sex").agg(F.max(F.struct("last_run", "cases")).alias("last"), F.min("state").alias("state"))
    total = F.max(F.when(F.col("cdc_sex") == ALL_SEXES, F.col("last.cases")))
    counted = by_sex.groupBy(*keys, *PLACE).agg(F.coalesce(total, F.sum("last.cases")).alias("cases"), F.min("state").alias("state"))
    return counted.groupBy(*keys, "state", F.trunc("day", "week").alias("week_start")).agg(F.sum("cases").alias("cases"))


def _age(now: Column, week_start) -> Column:
    return (F.datediff(now, week_start) / 7).cast("int")


def nowcast(raw: DataFrame, weeks: int = 20, group: str = "hanta") -> DataFrame:
    """What each state's recent weeks will reach once late reports are in: state, week_start, age, cases and expected_cases.

    A week's cases grow as it ages; by how much, past weeks tell. ``growth(k)`` compares what all weeks that are old
    enough had k + 1 weeks after their start with what they had after k. A recent week's cases are multiplied by the
    growth of every age it has yet to pass, up to ``weeks``. Only what full weeks of collection brought counts. Age is in weeks
    since the week's start; weeks younger than one have no estimate.

    Each record is reduced to its last row for every age before the ages are compared, so nothing is read twice. Age
    weeks + 1 stands for all that is known now; of the others a week has only those that it has reached."""
    rows = _computed(record_rows(raw).select("run_ts", "source_file", "row_pos", "cases", *IDENTITY))
    monday = F.lit(raw.agg(F.trunc(F.to_date(F.max("run_ts")), "week")).first()[0]).cast("date")
    now = monday.cast("timestamp_ntz")
    rows = rows.withColumn("week", F.trunc(_start_day(), "week")).where(
        (F.col("run_ts") < now) & F.col("week").isNotNull() & F.lower("cdc_group").contains(group))
    start = F.col("week").cast("timestamp_ntz")
    known_at = F.greatest(F.lit(1), F.floor(F.timestamp_diff("SECOND", start, F.col("run_ts")) / (7 * 86400)) + 1).cast("int")
    newest_by_age = rows.groupBy(F.least(known_at, F.lit(weeks + 1)).alias("from_age"), *_identity()).agg(
        F.max(F.struct("source_file", "row_pos", "cases", "cdc_state")).alias("version"), F.max("run_ts").alias("run_ts"))

    # All records of a place and day meet here, before they are spread over the ages, and are not shuffled again after that.
    # With a given number of partitions adaptive execution doesn't merge them by a size that the spreading multiplies.
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same = [F.col(f"same_{c}").alias(c) for c in IDENTITY]
    placed = newest_by_age.select("from_age", "version", "run_ts", *same, _start_day("same_cdc_start_date").alias("day")) \
        .repartition(partitions, *PLACE)
    by_age = Window.partitionBy(*IDENTITY, "day").orderBy("from_age")  # a row for each age at most
    ages = F.sequence("from_age", F.lead("from_age", 1, weeks + 2).over(by_age) - 1)
    records = placed.select(*PLACE, "cdc_sex", F.max("version").over(by_age).alias("last"), F.max("run_ts").over(by_age).alias("last_run"), ages.alias("ages")) \
        .select(*PLACE, "cdc_sex", "last.cases", title_case("last.cdc_state").alias("state"), "last_run", F.explode("ages").alias("known_age")) \
        .where((F.col("known_age") <= _age(monday, F.trunc("day", "week"))) | (F.col("known_age") == weeks + 1))
    curve = weekly_curve(records, "known_age", group=group)

    now_known = F.max(F.when(F.col("known_age") == weeks + 1, F.col("cases"))).over(Window.partitionBy("state", "week_start"))
    known = curve.withColumns({"now": now_known, "age": _age(monday, "week_start")}) \
        .where(F.col("now").isNotNull()).checkpoint()
    sums = {r["known_age"]: r for r in known.groupBy("known_age").agg(
        F.sum(F.when(F.col("age") > F.col("known_age"), F.col("cases"))).alias("before"),
        F.sum(F.when(F.col("age") >= F.col("known_age"), F.col("cases"))).alias("after")).collect()}  # a row for each age

    def growth(k):
        before, after = (sums[j][name] if j in sums else None for j, name in ((k, "before"), (k + 1, "after")))
        return after / before if before and after else 1.0

    expected, factor = F.when(F.col("age") >= weeks, F.lit(1.0)), 1.0
    for k in range(weeks - 1, 0, -1):
        factor *= growth(k)
        expected = expected.when(F.col("age") == k, F.lit(factor))
    return known.where(F.col("known_age") == weeks + 1).select("state", "week_start", "age", "cases", (F.col("cases") * expected).alias("expected_cases"))
