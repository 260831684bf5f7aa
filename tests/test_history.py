"""The master's history, its changes and surveillance records against plain-Python statements of their rules."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from epiflow import jobs
from epiflow.operators import analytics, history, surveillance
from epiflow.schemas import CLEAN_SCHEMA, RAW_REPORTS_SCHEMA
from epiflow.sources import tables
from .compare import diff, norm
from .test_plans import shuffled

STATE = ["source", "data_type", "title", "strain", "confirmed_cases", "confirmed_deaths", "country", "state_province", "published_date",
         "case_fatality_rate", "cdc_group", "cdc_state", "cdc_start_date", "cdc_end_date", "cdc_sex", "cdc_data_as_of"]


@pytest.fixture(params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def got(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def pooled(cases, deaths):
    return float(round(deaths / cases * 100, 1)) if cases else None


def cards(master):
    cases, deaths = (sum(r[c] or 0 for r in master) for c in ("confirmed_cases", "confirmed_deaths"))
    strains = Counter()
    for r in master:
        strains[r["strain"]] += r["confirmed_cases"] or 0
    ranked = sorted((-n, s) for s, n in strains.items() if s not in (None, "Unknown"))
    return len(master), cases, deaths, pooled(cases, deaths), ranked[0][1] if ranked else None


def test_a_removed_report_is_named(spark):
    old = spark.createDataFrame([("u", 3), ("v", None)], "url string, confirmed_cases long")
    full = lambda df: spark.createDataFrame([], CLEAN_SCHEMA).unionByName(df, allowMissingColumns=True)
    changed = history.master_changes(full(old), full(old.where("url = 'v'"))).collect()
    assert [(r.url, r.change, r.changed_columns, r.old_cases, r.new_cases) for r in changed] == [("u", "removed", [], 3, None)]


def test_outbreak_event_totals(spark, folder):
    events = defaultdict(list)
    for r in jobs.curated_seed_publish(spark, folder).collect():
        if r.url is not None and r.url.split("#")[0] != "https://open-data.example.gov/resource/hx7q-2mfd":
            events[r.url.split("#")[0]].append(r)
    want = Counter()
    for event, rows in events.items():
        total = [r for r in rows if r.url == event + "#cluster-total" and r.confirmed_cases is not None]
        cases, deaths = (sum(r[c] or 0 for r in total or rows) for c in ("confirmed_cases", "confirmed_deaths"))
        want[event, len(rows), bool(total), cases, deaths, pooled(cases, deaths)] += 1
    found = got(jobs.outbreak_event_totals(spark, folder))
    assert found == want, diff(found, want)


def test_a_cluster_total_includes_its_parts(spark):
    rows = [("p#cluster-total", 7, 3), ("p#case-1", 2, None), ("p#case-2", 1, 1), ("q#cluster-total", None, 9), ("q#a", 4, 1), ("r", None, None)]
    df = spark.createDataFrame(rows, "url string, confirmed_cases long, confirmed_deaths long")
    assert {tuple(r) for r in analytics.event_totals(df).collect()} == {
        ("p", 3, True, 7, 3, 42.9), ("q", 2, False, 4, 10, 250.0), ("r", 1, False, 0, 0, None)}


# ------------------------------------------------------------------ surveillance records

NAMES = ("disease", "group", "state", "start_date", "end_date", "sex", "data_as_of", "count")


def record_master(parsed):
    kept = {}
    for key, values, cases, row in sorted(parsed, key=lambda r: (r[3]["source_file"], r[3]["row_pos"])):
        runs = [row["run_ts"], *(kept[key][2:] if key in kept else ())]
        kept[key] = values, cases, min(runs), max(runs)
    return kept


def curve(parsed):
    by_sex = defaultdict(dict)
    for (disease, group, state, start, _, sex), (values, cases, _, last_run) in record_master(parsed).items():
        try:
            day = datetime.strptime((start or "")[:10], "%Y-%m-%d").date()
        except ValueError:
            continue
        if cases is not None and "hanta" in (group or "") and len(start) >= 10:
            held = by_sex[disease, group, state, day]
            held[sex] = max(held.get(sex, (last_run, cases)), (last_run, cases))
    out = Counter()
    for (_, _, state, day), sexes in by_sex.items():
        cases = sexes["all sexes"][1] if "all sexes" in sexes else sum(n for _, n in sexes.values())
        out[state and state.title(), day - timedelta(day.weekday())] += cases
    return dict(out)


def test_a_week_grows_as_late_reports_come_in(spark):
    # Made-up records: an old week doubles in its second week, so the latest one is expected to.
    def row(k, run, start, count):
        summary = json.dumps({"disease": "Hantavirus", "group": "Hantavirus", "state": "utah", "start_date": start, "sex": "All sexes", "count": count})
        return {"source": "CDC_API", "summary": summary, "run_ts": run, "source_file": f"f{k}", "row_pos": 0}
    rows = [row(1, datetime(2026, 1, 6), "2026-01-05", "4"), row(2, datetime(2026, 1, 13), "2026-01-05", "8"),
            row(3, datetime(2026, 2, 3), "2026-02-02", "5"), row(4, datetime(2026, 2, 10), "2026-02-02", "99")]
    raw = spark.createDataFrame([{c: r.get(c) for c in RAW_REPORTS_SCHEMA.names} for r in rows], RAW_REPORTS_SCHEMA)
    assert {tuple(r) for r in surveillance.nowcast(raw, 3).collect()} == {
        ("Utah", date(2026, 1, 5), 5, 8, 8.0), ("Utah", date(2026, 2, 2), 1, 5, 10.0)}


def test_surveillance_records_are_parsed_once(spark):
    rows = surveillance.record_rows(spark.createDataFrame([], RAW_REPORTS_SCHEMA).repartition(2))
    plan = rows.where("cdc_state is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("parsejson") == 1


def test_empty_tables_give_empty_results(spark):
    raw = spark.createDataFrame([], RAW_REPORTS_SCHEMA)
    gazetteer = spark.createDataFrame([], "priority int, alias string, country string")
    cleaned = jobs.clean.clean_reports(raw, gazetteer, keep=("row_pos", "landed_at"))
    for df in (history.state_history(cleaned), history.daily_cards(cleaned), surveillance.record_master(raw), surveillance.nowcast(raw)):
        assert df.count() == 0


def test_states_go_on_over_days_and_move_once_after_they_are_compared(spark):
    """The reports are made up: each letter is the title of one version, and the hour in which it landed follows from its place."""
    days = {"u": ["AA", "ABCB", "B", "BBA", "", "A", "AC"], None: ["A", "A"], "": ["", "", "B"]}
    rows = [(url, title, "f", k, datetime(2026, 1, 1 + d, 1 + k)) for url, texts in days.items() for d, text in enumerate(texts) for k, title in enumerate(text)]
    cleaned = spark.createDataFrame(rows + rows[:3], "url string, title string, source_file string, row_pos long, landed_at timestamp_ntz")
    others = [c for c in CLEAN_SCHEMA if c.name not in cleaned.columns]
    found = history.state_history(cleaned.select("*", *[F.lit(None).cast(c.dataType).alias(c.name) for c in others]))
    starts = {"u": [(1, 1, "A"), (2, 2, "B"), (2, 3, "C"), (2, 4, "B"), (4, 3, "A"), (7, 2, "C")], None: [(1, 1, "A"), (3, 1, "B")]}
    expected = set()
    for url, changes in starts.items():
        times = [datetime(2026, 1, day, hour) for day, hour, _ in changes] + [None]
        expected |= {(url, times[i], times[i + 1], title) for i, (_, _, title) in enumerate(changes)}
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in found.select("url", "valid_from", "valid_to", "title").collect())
    assert len(shuffled(found)) == 1
