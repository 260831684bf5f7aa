"""Plan properties: no Python in the cleaning stage, pushdown, map-side dedup, what is shuffled."""

import re

from epiflow import jobs
from epiflow.operators import clean, ingest, merge, surveillance
from epiflow.sources import sinks, tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled(df):
    """The columns that each shuffle of ``df`` moves."""
    text = df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)


def test_clean_reports_is_jvm_only_and_does_not_shuffle_by_key(spark, tables_dir):
    p = plan(clean.clean_reports(tables.read_table(spark, tables_dir, "raw_reports"),
                                 tables.gazetteer(spark, tables_dir)))
    assert "EvalPython" not in p
    assert "Exchange" not in p


def test_filters_and_columns_reach_the_scan(spark, tables_dir):
    p = jobs.cases_by_state(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(country,United States)" in p
    assert "ReadSchema: struct<confirmed_cases:bigint,confirmed_deaths:bigint,country:string,state_province:string>" in p


def test_keep_last_combines_before_the_shuffle(spark, tables_dir):
    raw = tables.read_table(spark, tables_dir, "raw_reports")
    p = plan(merge.dedup_keep_last(raw))
    assert p.count("Exchange") == 1
    assert "partial_max_by" in p


def test_generated_methods_of_the_cleaning_step_are_compiled(spark, tables_dir):
    """The JVM never compiles methods above 8,000 bytes by default."""
    for job in (jobs.clean_reports, jobs.surveillance_overrides, jobs.date_normalize):
        stages = job(spark, tables_dir)._jdf.queryExecution().debug().codegenToSeq()
        assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_rows_of_an_hour_are_chosen_without_shuffling_them(spark, tables_dir):
    moved = shuffled(sinks.latest_runs(tables.read_table(spark, tables_dir, "raw_reports")))
    assert len(moved) == 1 and "title#" not in moved[0]


def test_columns_that_follow_from_others_are_not_shuffled(spark):
    union = spark.createDataFrame([], "run_ts timestamp_ntz, source_rank int, fetch_seq long, item_pos int, source string, data_type string, "
                                      "title string, summary string, url string, published_date string, country string, "
                                      "state_province string, strain string")
    moved = shuffled(ingest.collected_rows(union))
    assert moved and not any(c in m for m in moved for c in ("collected_at#", "source_file#"))


def test_gathered_records_are_shuffled_only_as_sums_of_weeks(spark):
    records = spark.createDataFrame([], "age int, disease string, cdc_group string, cdc_state string, day date, cdc_sex string, "
                                        "state string, cases long, last_run timestamp_ntz")
    moved = shuffled(surveillance.weekly_curve(records.repartition(*surveillance.PLACE), "age"))
    assert len(moved) == 2 and "disease#" not in moved[1]
