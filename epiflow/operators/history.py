"""The master through time: every state of every report, the headline cards of past days, and
what differs between two versions of the master.

A single URL may carry a large share of all rows. Its versions are therefore first reduced to one
for each landing time, combined before the shuffle, and then compared day by day: one window holds
the versions of a URL on one day, and a second one only the first and last change of each of its days.
"""

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.rates import pooled_rate
from ..schemas import CLEAN_COLUMNS
from .analytics import _eligible_strain, _sum0
from .merge import blank_to_null

# What a report says, as opposed to when and from which file it was collected.
STATE_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("url", "collected_at", "source_file")]


def state_history(cleaned: DataFrame) -> DataFrame:
    """One row per URL and stretch of time in which its state stayed equal: url, valid_from, valid_to (null
    for the current state) and the state's columns.

    ``cleaned`` has the clean columns, row_pos and landed_at. Null and '' are one value, and all rows without a
    URL count as one report. Of rows of a URL that landed together the last by (source_file, row_pos)
    counts. A state that returns after another one starts a new stretch. Rows without landed_at are left out."""
    rows = blank_to_null(cleaned.where(F.col("landed_at").isNotNull()))
    versions = rows.groupBy("url", "landed_at").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.struct("source_file", "row_pos")).alias("state"))
    in_day = Window.partitionBy("url", "day").orderBy("landed_at")
    changes = versions.withColumn("day", F.to_date("landed_at")).withColumn("before", F.lag("state").over(in_day)) \
        .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))) \
        .select("url", "day", "landed_at", "state", F.col("before").isNull().alias("opens_day"),
                F.lead("landed_at").over(in_day).alias("next_change")).checkpoint()

    # Changes between two others of their day are complete. Only a day's first and last one depend on other days: the first
    # may go on from the day before, and the last holds until the next real change, which may be the second one of its day.
    at_edge = F.col("opens_day") | F.col("next_change").isNull()
    by_time = Window.partitionBy("url").orderBy("landed_at")
    edges = changes.where(at_edge) \
        .withColumn("goes_on", F.col("opens_day") & F.col("state").eqNullSafe(F.lag("state").over(by_time))) \
        .withColumn("change", F.when(F.col("goes_on"), F.col("next_change")).otherwise(F.col("landed_at"))) \
        .withColumn("next_change", F.coalesce("next_change", F.expr("lead(change) IGNORE NULLS OVER (PARTITION BY url ORDER BY landed_at)"))) \
        .where(~F.col("goes_on"))
    return changes.where(~at_edge).unionByName(edges.select(*changes.columns)) \
        .select("url", F.col("landed_at").alias("valid_from"), F.col("next_change").alias("valid_to"), "state.*")


def daily_cards(cleaned: DataFrame) -> DataFrame:
    """The headline cards as they stood at the end of every day from the first landing to the last: day, reports,
    total_cases, total_deaths, fatality_rate and primary_strain.

    No day's master is built. A report's values are added on the day they land and taken back on the day a
    revision lands; each strain's running sums then hold until its next change. Rows as for ``state_history``."""
    rows = blank_to_null(cleaned.where(F.col("landed_at").isNotNull()).select(
        "url", "landed_at", "source_file", "row_pos", "strain", "confirmed_cases", "confirmed_deaths"))
    latest = rows.groupBy("url", F.to_date("landed_at").alias("day")).agg(
        F.max_by(F.struct("strain", "confirmed_cases", "confirmed_deaths"), F.struct("landed_at", "source_file", "row_pos")).alias("row"))
    until = F.lead("day").over(Window.partitionBy("url").orderBy("day"))

    def change(day, sign):
        return F.struct(day.alias("day"), F.lit(sign).alias("reports"), *[
            (sign * F.coalesce(F.col(f"row.{c}"), F.lit(0))).alias(c) for c in ("confirmed_cases", "confirmed_deaths")])

    figures = ("reports", "confirmed_cases", "confirmed_deaths")
    changes = latest.withColumn("until", until) \
        .select("row.strain", F.explode(F.array(change(F.col("day"), 1), change(F.col("until"), -1))).alias("change")) \
        .select("strain", "change.*").where(F.col("day").isNotNull()) \
        .groupBy("strain", "day").agg(*[F.sum(c).alias(c) for c in figures]).checkpoint()
    last_day = changes.agg(F.max("day")).first()[0]
    by_day = Window.partitionBy("strain").orderBy("day")
    held = changes.select("strain", "day", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day).cast("date")).alias("last"),
                          *[F.sum(c).over(by_day).alias(c) for c in figures])
    by_strain = held.select("strain", *figures, F.explode(F.sequence("day", "last")).alias("day"))
    ranked = F.when(_eligible_strain() & (F.col("reports") > 0), F.struct((-F.col("confirmed_cases")).alias("fewest"), F.col("strain")))
    return by_strain.groupBy("day").agg(
        _sum0("reports").alias("reports"), _sum0("confirmed_cases").alias("total_cases"), _sum0("confirmed_deaths").alias("total_deaths"),
        F.min(ranked).alias("leading")).select(
        "day", "reports", "total_cases", "total_deaths", pooled_rate("total_cases", "total_deaths").alias("fatality_rate"),
        F.col("leading.strain").alias("primary_strain"))


def master_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Reports that differ between two versions of the master: url, change ('added', 'changed' or 'removed'), changed_columns
    (only of changed reports, in the order of the clean columns) and both versions' counts.

    Null equals null and '' counts as null. When and from which file a report was collected is not compared. Where a version
    repeats a URL its row with the greatest row_pos counts. Both versions meet in one aggregation by URL."""
    def side(df, is_new):
        position = F.col("row_pos") if "row_pos" in df.columns else F.lit(0)
        return blank_to_null(df.select("url", F.lit(is_new).alias("is_new"), position.cast("long").alias("at"), *STATE_COLUMNS))

    def version(is_new):
        return F.max_by(F.when(F.col("is_new") == is_new, F.struct(*STATE_COLUMNS)), F.when(F.col("is_new") == is_new, F.col("at")))

    both = side(old, False).unionByName(side(new, True)).groupBy("url").agg(version(False).alias("old"), version(True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in STATE_COLUMNS]))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn("change", change).select(
        "url", "change", F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.confirmed_cases").alias("old_cases"), F.col("new.confirmed_cases").alias("new_cases"),
        F.col("old.confirmed_deaths").alias("old_deaths"), F.col("new.confirmed_deaths").alias("new_deaths"))
