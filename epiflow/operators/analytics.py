"""Dashboard and analysis queries over the master table.

Sums ignore nulls and are 0 when there is nothing to sum; fatality rates are ratios
of sums (``pooled_rate``). Grouping keys compare exactly, and a null key forms its own
group. All of these are hash aggregations with map-side partial aggregation.
"""

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.dates import iso_day
from ..functions.rates import pooled_rate
from ..vocabulary import CLUSTER_TOTAL, SURVEILLANCE_DATASET_URL


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _totals(rate=True):
    aggs = [F.count(F.lit(1)).alias("reports"),
            _sum0("confirmed_cases").alias("total_cases"),
            _sum0("confirmed_deaths").alias("total_deaths")]
    return aggs


def totals_by(df: DataFrame, keys, rate=True) -> DataFrame:
    out = df.groupBy(*keys).agg(*_totals())
    return out.withColumn("fatality_rate", pooled_rate("total_cases", "total_deaths")) if rate else out


def with_day(df: DataFrame, out="day") -> DataFrame:
    """Rows whose published_date is a real date written as yyyy-MM-dd, with that date."""
    return df.withColumn(out, iso_day("published_date")).where(F.col(out).isNotNull())


def outbreak_totals(master: DataFrame) -> DataFrame:
    return totals_by(master, [])


def cases_by_country(master: DataFrame) -> DataFrame:
    return totals_by(master, ["country"])


def cases_by_state(master: DataFrame, country="United States") -> DataFrame:
    return totals_by(master.where(F.col("country") == country), ["state_province"])


def case_trend(master: DataFrame) -> DataFrame:
    return totals_by(with_day(master), ["day"])


def country_daily_trend(master: DataFrame) -> DataFrame:
    return totals_by(with_day(master), ["country", "day"])


def strain_by_country(master: DataFrame) -> DataFrame:
    return totals_by(master, ["country", "strain"], rate=False)


def state_weekly_trend(master: DataFrame, country="United States") -> DataFrame:
    df = with_day(master.where(F.col("country") == country))
    df = df.withColumn("week_start", F.trunc("day", "week"))
    return totals_by(df, ["state_province", "week_start"], rate=False)


def strain_weekly_trend(master: DataFrame) -> DataFrame:
    """Weekly (Monday-based) reports, cases and deaths per strain by publication week,
    for rows with a real yyyy-MM-dd publication date; null strain forms its own group."""
    df = with_day(master).withColumn("week_start", F.trunc("day", "week"))
    return totals_by(df, ["strain", "week_start"], rate=False)


def dashboard_slice(master: DataFrame, countries=("Chile", "Argentina", "United States"),
                    start="2025-12-01", end="2026-02-28", strains=None) -> DataFrame:
    """Rows passing every filter that is set; rows are returned unchanged."""
    df = master
    if countries is not None:
        df = df.where(F.col("country").isin(list(countries)))
    if strains is not None:
        df = df.where(F.col("strain").isin(list(strains)))
    if start is not None or end is not None:
        day = iso_day("published_date")
        cond = day.isNotNull()
        if start is not None:
            cond = cond & (day >= F.to_date(F.lit(str(start))))
        if end is not None:
            cond = cond & (day <= F.to_date(F.lit(str(end))))
        df = df.where(cond)
    return df


def _strain_sums(master: DataFrame) -> DataFrame:
    return master.groupBy("strain").agg(_sum0("confirmed_cases").alias("cases"),
                                        _sum0("confirmed_deaths").alias("deaths"))


def _eligible_strain():
    return F.col("strain").isNotNull() & (F.col("strain") != "Unknown")


def primary_strain(master: DataFrame) -> DataFrame:
    """The strain with the most cases, ignoring null and 'Unknown'; ties alphabetical."""
    return _strain_sums(master).where(_eligible_strain()) \
        .orderBy(F.col("cases").desc(), F.col("strain").asc()).limit(1).select("strain", "cases")


def dashboard_cards(master: DataFrame) -> DataFrame:
    """Headline cards in one pass: totals, pooled rate and primary strain."""
    per_strain = _strain_sums(master)
    rank = F.when(_eligible_strain(), F.struct((-F.col("cases")).alias("neg_cases"), F.col("strain")))
    cards = per_strain.agg(_sum0("cases").alias("total_cases"), _sum0("deaths").alias("total_deaths"),
                           F.min_by(F.when(_eligible_strain(), F.col("strain")), rank).alias("primary_strain"))
    return cards.select("total_cases", "total_deaths",
                        pooled_rate("total_cases", "total_deaths").alias("fatality_rate"), "primary_strain")


def event_totals(master: DataFrame, leave_out=SURVEILLANCE_DATASET_URL) -> DataFrame:
    """Cases and deaths per outbreak report page, its URL up to the first '#'.

    A page may list a cluster's parts and, as '#cluster-total', their total. Where that row has a case count it alone
    counts, as it includes the others. Rows without a URL and those of the ``leave_out`` address, whose fragments
    are positions and not parts, are left out. A total URL is expected once; of several the one with most cases counts."""
    page = F.substring_index("url", "#", 1)
    rows = master.withColumn("event", page).where(F.col("event").isNotNull() & (F.col("event") != leave_out))
    is_total = (F.col("url") == F.concat("event", F.lit("#" + CLUSTER_TOTAL))) & F.col("confirmed_cases").isNotNull()
    sums = rows.groupBy("event").agg(
        *_totals(), F.max(F.when(is_total, F.struct("confirmed_cases", "confirmed_deaths"))).alias("total"))
    either = lambda c, s: F.when(F.col("total").isNotNull(), F.coalesce(f"total.{c}", F.lit(0))).otherwise(F.col(s)).alias(s)
    return sums.select("event", "reports", F.col("total").isNotNull().alias("has_total"), either("confirmed_cases", "total_cases"),
                       either("confirmed_deaths", "total_deaths")) \
        .withColumn("fatality_rate", pooled_rate("total_cases", "total_deaths"))


def source_contribution(master: DataFrame) -> DataFrame:
    return master.groupBy("source").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("confirmed_cases").alias("with_cases"),
        _sum0("confirmed_cases").alias("total_cases"),
        _sum0("confirmed_deaths").alias("total_deaths"),
        F.count_distinct(F.nullif("country", F.lit(""))).alias("countries"))


def field_completeness_by_source(master: DataFrame) -> DataFrame:
    return master.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("confirmed_cases").alias("with_cases"),
        F.count("confirmed_deaths").alias("with_deaths"),
        F.count(F.nullif("country", F.lit(""))).alias("with_country"),
        F.count(iso_day("published_date")).alias("with_iso_date"))


def master_summary(master: DataFrame) -> DataFrame:
    published = F.nullif("published_date", F.lit(""))
    return master.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("confirmed_cases").alias("rows_with_cases"),
        F.count("confirmed_deaths").alias("rows_with_deaths"),
        F.count_distinct(F.nullif("country", F.lit(""))).alias("countries"),
        F.min(published).alias("min_published"),
        F.max(published).alias("max_published"))


def first_report_per_country(master: DataFrame) -> DataFrame:
    """Earliest ISO publication day per country, its row count and smallest URL."""
    df = with_day(master.where(F.col("country").isNotNull() & (F.col("country") != "")))
    per_day = df.groupBy("country", "day").agg(F.count(F.lit(1)).alias("n"), F.min("url").alias("url"))
    first = per_day.groupBy("country").agg(F.min_by(F.struct("day", "n", "url"), F.col("day")).alias("f"))
    return first.select("country", F.col("f.day").alias("first_day"),
                        F.col("f.n").alias("reports_that_day"), F.col("f.url").alias("first_url"))


def _daily_cases(df: DataFrame) -> DataFrame:
    return df.groupBy("country", "day").agg(_sum0("confirmed_cases").alias("cases_day"))


def rolling_7day_cases(master: DataFrame) -> DataFrame:
    """Day's cases and the trailing seven-day total per country.

    The window runs over the (country, day) aggregate, which holds at most one row
    per calendar day per country, so even a dominant country is a small partition."""
    daily = _daily_cases(with_day(master))
    w = Window.partitionBy("country").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("cases_7d", F.sum("cases_day").over(w).cast("long"))


def case_spike_days(master: DataFrame, min_cases=5, factor=3.0, lookback_days=28) -> DataFrame:
    """Country days whose cases reach ``min_cases`` and exceed ``factor`` times the daily
    average of the previous ``lookback_days`` days (missing days count as 0)."""
    daily = _daily_cases(with_day(master.where(F.col("country").isNotNull())))
    w = Window.partitionBy("country").orderBy(F.unix_date("day")).rangeBetween(-lookback_days, -1)
    out = daily.withColumn("baseline", F.coalesce(F.sum("cases_day").over(w), F.lit(0)) / float(lookback_days))
    return out.where((F.col("cases_day") >= min_cases) & (F.col("cases_day") > factor * F.col("baseline")))
