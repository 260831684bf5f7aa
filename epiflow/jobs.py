"""Ready-to-run jobs: each takes a SparkSession and the folder holding the landed tables
(``<tables_dir>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that write (snapshots, master versions, exports) write below the shared
``spark.checkpoint.dir`` in a fresh folder per run and return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from .operators import analytics, approx, audit, clean, corrections, health, history, ingest, linkage, merge, surveillance
from .operators.curated import curated_load as _curated_load
from .operators.gazetteer import Gazetteer
from .plans import runs, star_model
from .schemas import CDC_COLUMNS, CLEAN_COLUMNS, RAW_COLUMNS
from .session import work_dir
from .sources import csv_files, sinks, tables
from .vocabulary import DEFAULT_AS_OF, DEFAULT_KEYWORDS


def _gaz(spark, tables_dir):
    return Gazetteer(tables.gazetteer(spark, tables_dir))


def _raw(spark, tables_dir):
    return tables.raw_reports(spark, tables_dir)


def _master(spark, tables_dir):
    return tables.master_prior(spark, tables_dir)


def _responses(spark, tables_dir):
    return tables.responses(spark, tables_dir)


# ------------------------------------------------------------------- cleaning parts

def clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw report row cleaned: counts, country, dates, overrides, fatality rate."""
    return clean.clean_reports(_raw(spark, tables_dir), _gaz(spark, tables_dir))


def country_standardize(spark, tables_dir):
    """Standard country name of every raw row's country value."""
    return clean.country_standardize(_raw(spark, tables_dir), _gaz(spark, tables_dir)) \
                .select("source_file", "row_pos", "country_std")


def country_from_text(spark, tables_dir, whole_words=False):
    """Country of every raw row, searched in title and summary when not given."""
    return clean.country_from_text(_raw(spark, tables_dir), _gaz(spark, tables_dir), whole_words) \
                .select("source_file", "row_pos", "country")


def date_normalize(spark, tables_dir):
    """Published and collected dates of every raw row in ISO form where recognised."""
    return clean.date_normalize(_raw(spark, tables_dir)).select(
        "source_file", "row_pos", "published_date", "collected_at")


def case_count_extract(spark, tables_dir):
    """Case count read from every raw row's summary."""
    return clean.extract_counts(_raw(spark, tables_dir)).select("source_file", "row_pos", "cases")


def death_count_extract(spark, tables_dir):
    """Death count read from every raw row's summary."""
    return clean.extract_counts(_raw(spark, tables_dir)).select("source_file", "row_pos", "deaths")


def count_backfill(spark, tables_dir):
    """Given counts, with missing ones read from the summary."""
    return clean.count_backfill(_raw(spark, tables_dir)).select(
        "source_file", "row_pos", "confirmed_cases", "confirmed_deaths")


def fatality_rate(spark, tables_dir):
    """Per-row fatality rate from the backfilled counts."""
    return clean.fatality_rate(clean.count_backfill(_raw(spark, tables_dir))).select(
        "source_file", "row_pos", "confirmed_cases", "confirmed_deaths", "case_fatality_rate")


def strain_tag(spark, tables_dir):
    """Andes when title and summary mention andes, else Unknown."""
    return clean.strain_tag(_raw(spark, tables_dir)).select("source_file", "row_pos", "strain_tag")


def surveillance_json_unpack(spark, tables_dir):
    """The six surveillance fields unpacked from API rows' JSON summaries."""
    return clean.surveillance_json_unpack(_raw(spark, tables_dir)).select("source_file", "row_pos", *CDC_COLUMNS)


def surveillance_overrides(spark, tables_dir):
    """Country, state, strain and published date after surveillance-record overrides."""
    df = clean.surveillance_json_unpack(_raw(spark, tables_dir))
    df = clean.country_from_text(df, _gaz(spark, tables_dir))
    return clean.date_normalize(clean.surveillance_overrides(df), ["published_date"]).select(
        "source_file", "row_pos", "country", "state_province", "strain", "published_date")


def text_tidy(spark, tables_dir):
    """Stripped titles and states, summaries cut to their source's stored length."""
    return clean.text_tidy(_raw(spark, tables_dir)).select("source_file", "row_pos", "title", "state_province",
                                                           "summary")


def latest_country_fatality(spark, tables_dir):
    """Cases, deaths and fatality rate by country over the latest version of each report."""
    cleaned = clean.clean_reports(_raw(spark, tables_dir), _gaz(spark, tables_dir), keep=("row_pos",))
    # Only the columns the totals need travel through the deduplication, so Catalyst
    # prunes the cleaning steps that do not feed them (dates, payload unpacking).
    slim = cleaned.select(F.nullif("url", F.lit("")).alias("url"), "source_file", "row_pos", "country",
                          "confirmed_cases", "confirmed_deaths")
    latest = merge.keep_last(slim, ["url"], [F.col("source_file"), F.col("row_pos")])
    return analytics.cases_by_country(latest)


# ---------------------------------------------------------------------- master views

def outbreak_totals(spark, tables_dir):
    """Total cases, deaths and pooled fatality rate over the master."""
    return analytics.outbreak_totals(_master(spark, tables_dir))


def primary_strain(spark, tables_dir):
    """The strain with the most cases in the master."""
    return analytics.primary_strain(_master(spark, tables_dir))


def cases_by_country(spark, tables_dir):
    """Outbreak totals per country."""
    return analytics.cases_by_country(_master(spark, tables_dir))


def cases_by_state(spark, tables_dir, country="United States"):
    """Outbreak totals per state of one country."""
    return analytics.cases_by_state(_master(spark, tables_dir), country)


def case_trend(spark, tables_dir):
    """Outbreak totals per publication day."""
    return analytics.case_trend(_master(spark, tables_dir))


def dashboard_slice(spark, tables_dir):
    """Master rows within the dashboard's default country and date filters."""
    return analytics.dashboard_slice(_master(spark, tables_dir))


def state_weekly_trend(spark, tables_dir):
    """Weekly cases and deaths per United States state."""
    return analytics.state_weekly_trend(_master(spark, tables_dir))


def strain_weekly_trend(spark, tables_dir):
    """Weekly cases and deaths per strain."""
    return analytics.strain_weekly_trend(_master(spark, tables_dir))


def country_daily_trend(spark, tables_dir):
    """Outbreak totals per country and publication day."""
    return analytics.country_daily_trend(_master(spark, tables_dir))


def strain_by_country(spark, tables_dir):
    """Cases and deaths per country and strain."""
    return analytics.strain_by_country(_master(spark, tables_dir))


def dashboard_cards(spark, tables_dir):
    """Headline cards: totals, pooled rate and primary strain."""
    return analytics.dashboard_cards(_master(spark, tables_dir))


def source_contribution(spark, tables_dir):
    """Reports, cases, deaths and countries each source contributes to the master."""
    return analytics.source_contribution(_master(spark, tables_dir))


def field_completeness_by_source(spark, tables_dir):
    """How many master rows per source carry each key field."""
    return analytics.field_completeness_by_source(_master(spark, tables_dir))


def master_summary(spark, tables_dir):
    """Master figures: rows, rows with counts, countries and published date range."""
    return analytics.master_summary(_master(spark, tables_dir))


def first_report_per_country(spark, tables_dir):
    """First publication day per country and the report that opened it."""
    return analytics.first_report_per_country(_master(spark, tables_dir))


def rolling_7day_cases(spark, tables_dir):
    """Daily and trailing seven-day cases per country."""
    return analytics.rolling_7day_cases(_master(spark, tables_dir))


def case_spike_days(spark, tables_dir):
    """Country days far above their previous four weeks' daily average."""
    return analytics.case_spike_days(_master(spark, tables_dir))


def report_linkage_components(spark, tables_dir):
    """Groups of master URLs linked by shared page address or title."""
    return linkage.report_linkage_components(_master(spark, tables_dir))


# ------------------------------------------------------------------------ raw audits

def unparsed_date_audit(spark, tables_dir):
    """Per source, raw rows with unparsed or missing publication dates."""
    return audit.unparsed_date_audit(_raw(spark, tables_dir))


def unknown_country_values(spark, tables_dir):
    """Raw country values the gazetteer does not know."""
    return audit.unknown_country_values(_raw(spark, tables_dir), tables.gazetteer(spark, tables_dir))


def repeated_delivery_audit(spark, tables_dir):
    """Raw files whose rows arrived more than once."""
    return audit.repeated_delivery_audit(_raw(spark, tables_dir))


def new_reports_per_run(spark, tables_dir):
    """Per run: rows, distinct URLs and URLs first seen in that run."""
    return audit.new_reports_per_run(_raw(spark, tables_dir))


def keyword_hit_counts(spark, tables_dir):
    """Per topic keyword: matching raw rows and distinct URLs."""
    return audit.keyword_hit_counts(_raw(spark, tables_dir))


def landing_delay_profile(spark, tables_dir):
    """Per collection day: files landed, late files and largest delay."""
    return audit.landing_delay_profile(_raw(spark, tables_dir))


def positional_url_collisions(spark, tables_dir):
    """Positional surveillance URLs reused for different records."""
    return audit.positional_url_collisions(_raw(spark, tables_dir))


def cross_source_overlap(spark, tables_dir):
    """URLs carried by more than one source."""
    return audit.cross_source_overlap(_raw(spark, tables_dir))


def report_revision_history(spark, tables_dir):
    """Per URL: versions, runs, first and last run, distinct titles."""
    return audit.report_revision_history(_raw(spark, tables_dir))


def count_revision_log(spark, tables_dir):
    """Report versions whose counts changed from the previous version."""
    return audit.count_revision_log(_raw(spark, tables_dir))


def report_first_seen_lag(spark, tables_dir):
    """Per report URL, days between its publication date and the first run that collected it."""
    return audit.report_first_seen_lag(_raw(spark, tables_dir))


def dedup_keep_first(spark, tables_dir):
    """First row per URL within each collection run."""
    return merge.dedup_keep_first(_raw(spark, tables_dir))


def dedup_keep_last(spark, tables_dir):
    """Last version of each URL across runs."""
    return merge.dedup_keep_last(_raw(spark, tables_dir))


def keyword_filter(spark, tables_dir, columns=("title", "summary"), keywords=DEFAULT_KEYWORDS):
    """Raw rows that mention a keyword in one of the columns."""
    return ingest.keyword_filter(_raw(spark, tables_dir), columns, keywords)


def dedup_stats(spark, tables_dir):
    """Rows before and after upserting the cleaned raw rows into the master."""
    cleaned = clean.clean_reports(_raw(spark, tables_dir), _gaz(spark, tables_dir))
    return merge.upsert_stats(_master(spark, tables_dir), cleaned)


def approx_daily_distinct_reports(spark, tables_dir):
    """Approximate distinct report URLs per day and source."""
    return approx.approx_daily_distinct_reports(_raw(spark, tables_dir))


def approx_summary_length_quantiles(spark, tables_dir):
    """Approximate summary length percentiles per source."""
    return approx.approx_summary_length_quantiles(_raw(spark, tables_dir))


def approx_top_report_urls(spark, tables_dir):
    """The URLs with the most raw rows."""
    return approx.approx_top_report_urls(_raw(spark, tables_dir))


# --------------------------------------------------------- history and surveillance

def master_history(spark, tables_dir):
    """Every state of every report in the master, with the time in which it was current."""
    return runs.publish_history(_raw(spark, tables_dir), _gaz(spark, tables_dir), work_dir(spark, "master_history"))


def dashboard_history(spark, tables_dir):
    """The dashboard's headline cards at the end of every past day."""
    return history.daily_cards(clean.clean_reports(_raw(spark, tables_dir), _gaz(spark, tables_dir), keep=("row_pos", "landed_at")))


def surveillance_record_master(spark, tables_dir):
    """One row per real surveillance record, known by its content."""
    return surveillance.record_master(_raw(spark, tables_dir))


def surveillance_weekly_curve(spark, tables_dir):
    """Weekly hantavirus cases per state from the surveillance counts."""
    return surveillance.weekly_curve(surveillance.record_master(_raw(spark, tables_dir)))


def surveillance_nowcast(spark, tables_dir, weeks=20):
    """Cases of recent weeks, and what they will reach once late reports are in."""
    return surveillance.nowcast(_raw(spark, tables_dir), weeks)


# ------------------------------------------------------------------------ fetches

def status_filter(spark, tables_dir):
    """Fetches that answered HTTP 200 without error."""
    return ingest.status_filter(_responses(spark, tables_dir))


def rss_ingest(spark, tables_dir):
    """One raw row per on-topic news-feed item."""
    return ingest.rss_ingest(_responses(spark, tables_dir)).select(
        "run_ts", "fetch_seq", "item_pos", "source", "data_type", "title", "summary", "url", "published_date",
        "strain", "country", "state_province", "confirmed_cases", "confirmed_deaths")


def html_report_ingest(spark, tables_dir):
    """One raw row per fetched report page."""
    return ingest.html_report_ingest(_responses(spark, tables_dir))


def fallback_select(spark, tables_dir):
    """Per run, the primary or keyword-filtered fallback API records."""
    return ingest.fallback_select(_responses(spark, tables_dir)).select("run_ts", "role", "item_pos", "record")


def record_identity(spark, tables_dir):
    """Display title and positional URL of every selected API record."""
    return ingest.record_identity(ingest.fallback_select(_responses(spark, tables_dir))).select(
        "run_ts", "item_pos", "title", "url")


def json_api_ingest(spark, tables_dir):
    """One raw row per selected surveillance record."""
    return ingest.json_api_ingest(_responses(spark, tables_dir)).select(
        "run_ts", "role", "item_pos", "source", "data_type", "title", "summary", "url", "published_date",
        "country", "state_province", "strain")


def first_n_per_response(spark, tables_dir):
    """JSON array answers capped at their role's record limit."""
    return ingest.first_n_per_response(_responses(spark, tables_dir))


def record_keyword_filter(spark, tables_dir):
    """Fallback API records that mention the topic vocabulary."""
    return ingest.record_keyword_filter(_responses(spark, tables_dir))


def field_filter(spark, tables_dir):
    """API records whose group contains HANTA."""
    return ingest.field_filter(_responses(spark, tables_dir))


def source_union(spark, tables_dir):
    """All feed, page and API rows of each run, ranked by collector."""
    return ingest.source_union(_responses(spark, tables_dir))


def collection_summary(spark, tables_dir):
    """Per run: feed entries, rows per collector and unique rows kept."""
    return health.collection_summary(_responses(spark, tables_dir))


def feed_health(spark, tables_dir):
    """Per news-feed fetch: statuses, verdict, item count and sample titles."""
    return health.feed_health(_responses(spark, tables_dir))


def json_shape_profile(spark, tables_dir):
    """Per JSON fetch attempt: shape verdict, length and leading keys."""
    return health.json_shape_profile(_responses(spark, tables_dir))


def endpoint_diagnosis(spark, tables_dir):
    """Every endpoint probe with its verdict and samples."""
    return health.endpoint_diagnosis(_responses(spark, tables_dir))


def feed_uptime_daily(spark, tables_dir):
    """Per address and day: fetches, successes, errors and uptime."""
    return health.feed_uptime_daily(_responses(spark, tables_dir))


def run_source_health(spark, tables_dir):
    """Per run and collector: fetches, rows given and a verdict."""
    return health.run_source_health(_responses(spark, tables_dir))


def stale_feed_alert(spark, tables_dir):
    """Addresses without a successful fetch in the last 24 hours of the record."""
    return health.stale_feed_alert(_responses(spark, tables_dir))


# ------------------------------------------------------------------ files and sinks

def raw_csv_scan(spark, tables_dir):
    """Rows of every readable landed raw CSV file, bound by header name."""
    return csv_files.raw_csv_scan(tables.raw_files(spark, tables_dir))


def raw_conform(spark, tables_dir):
    """Landed raw CSV rows projected onto the raw columns with absent-column defaults."""
    return csv_files.raw_conform(csv_files.csv_records(tables.raw_files(spark, tables_dir)))


def file_load_stats(spark, tables_dir):
    """Per landed raw CSV file: load status, data rows and header columns."""
    return csv_files.file_load_stats(csv_files.csv_records(tables.raw_files(spark, tables_dir)))


def curated_load(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Curated records conformed to the clean schema."""
    return _curated_load(tables.curated_records(spark, tables_dir), as_of)


def schema_drift_union(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Master rows and conformed curated rows united by column name."""
    return merge.schema_drift_union(_master(spark, tables_dir),
                                    _curated_load(tables.curated_records(spark, tables_dir), as_of)) \
                .select(*CLEAN_COLUMNS, "row_pos", "entry_seq")


def raw_hourly_sink(spark, tables_dir):
    """Raw rows landed as hourly snapshots, read back."""
    path = work_dir(spark, "raw_hourly")
    raw = _raw(spark, tables_dir)
    sinks.raw_hourly_sink(raw, path)
    return sinks.read_hourly(spark, path)


def daily_snapshot_sink(spark, tables_dir, run_date=DEFAULT_AS_OF):
    """Cleaned rows written as the run date's snapshot, read back."""
    path = work_dir(spark, "daily_snapshot")
    cleaned = clean.clean_reports(_raw(spark, tables_dir), _gaz(spark, tables_dir))
    sinks.daily_snapshot_sink(cleaned, path, run_date)
    return sinks.read_daily(spark, path, run_date).select(*CLEAN_COLUMNS, "row_pos", "snapshot_date")


def master_csv_export(spark, tables_dir):
    """The master exported as one headed CSV file, read back."""
    path = work_dir(spark, "master_csv")
    sinks.master_csv_export(_master(spark, tables_dir), path)
    return sinks.read_csv_export(spark, path)


# ----------------------------------------------------------------------- batch runs

def hourly_collection(spark, tables_dir):
    """Hourly collection over all landed fetches: raw rows kept per run (snapshots landed)."""
    root = work_dir(spark, "hourly_collection")
    run = runs.hourly_collection(_responses(spark, tables_dir), root + "/raw", report_path=root + "/reports")
    return run.rows.select(*RAW_COLUMNS, "run_ts", "source_file", "row_pos")


def daily_clean_and_upsert(spark, tables_dir, run_date=DEFAULT_AS_OF):
    """Daily clean and upsert of all landed raw rows into the prior master."""
    root = work_dir(spark, "daily_clean")
    run = runs.daily_clean_and_upsert(_raw(spark, tables_dir), _master(spark, tables_dir),
                                      tables.gazetteer(spark, tables_dir), sinks.MasterStore(spark, root + "/master"),
                                      root + "/snapshots", run_date, report_path=root + "/reports")
    return run.master.select(*CLEAN_COLUMNS)


def csv_clean_and_upsert(spark, tables_dir, run_date=DEFAULT_AS_OF):
    """Daily clean and upsert of all landed raw CSV files into the prior master."""
    root = work_dir(spark, "csv_clean")
    run = runs.csv_clean_and_upsert(tables.raw_files(spark, tables_dir), _master(spark, tables_dir),
                                    tables.gazetteer(spark, tables_dir), sinks.MasterStore(spark, root + "/master"),
                                    root + "/snapshots", run_date, report_path=root + "/reports")
    return run.master.select(*CLEAN_COLUMNS)


def curated_seed_publish(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Curated records overlaid on the prior master."""
    root = work_dir(spark, "curated_publish")
    run = runs.curated_seed_publish(tables.curated_records(spark, tables_dir), _master(spark, tables_dir),
                                    sinks.MasterStore(spark, root + "/master"), root + "/side_copy", as_of)
    return run.master.select(*CLEAN_COLUMNS)


def master_change_feed(spark, tables_dir, run_date=DEFAULT_AS_OF):
    """What the daily run adds to and alters in the prior master."""
    master = daily_clean_and_upsert(spark, tables_dir, run_date)
    return runs.publish_changes(_master(spark, tables_dir), master, work_dir(spark, "master_changes"))


def outbreak_event_totals(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Cases and deaths per outbreak report page, clusters counted once."""
    return analytics.event_totals(curated_seed_publish(spark, tables_dir, as_of))


def bi_star_model(spark, tables_dir):
    """The master's fact table for BI tools, stored beside its tables of places, strains, sources and days."""
    return star_model.publish_star_model(_master(spark, tables_dir), work_dir(spark, "star_model")).facts


# ------------------------------------------------------------- corrections to the clean

def report_country_corrections(spark, tables_dir):
    """Reports that the map shows in a country their text never names."""
    return corrections.country_corrections(_raw(spark, tables_dir), _gaz(spark, tables_dir))


def report_count_corrections(spark, tables_dir):
    """Reports whose case or death count changes when numbers in prose are read with care."""
    return corrections.count_corrections(_raw(spark, tables_dir))
