"""Linkage, sketches, sinks and health views against plain-Python statements."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from epiflow import jobs
from epiflow.operators import approx
from epiflow.sources import tables

from . import pyref_ingest
from .compare import diff, norm

DATASET = "https://open-data.example.gov/resource/hx7q-2mfd"


@pytest.fixture(params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def test_report_linkage_components(spark, folder):
    master = [r.asDict() for r in tables.master_prior(spark, folder).collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    urls = {r["url"] for r in master if r["url"]}
    for u in urls:
        parent[u] = u
    by_key = defaultdict(set)
    for r in master:
        u = r["url"]
        if not u:
            continue
        base = u.split("#", 1)[0]
        if base != DATASET:
            by_key["p:" + base].add(u)
        t = (r["title"] or "").strip().lower()
        if t:
            by_key["t:" + t].add(u)
    for members in by_key.values():
        members = sorted(members)
        for m in members[1:]:
            union(members[0], m)
    comp = {u: find(u) for u in urls}
    size = Counter(comp.values())
    want = Counter((u, c, size[c]) for u, c in comp.items())
    got = rows_of(jobs.report_linkage_components(spark, folder))
    assert got == want, diff(got, want)


def test_approx_daily_distinct_reports_bounds(spark, folder):
    raw = tables.raw_reports(spark, folder).collect()
    exact_rows, urls = Counter(), defaultdict(set)
    for r in raw:
        k = (r.run_ts.date(), r.source)
        exact_rows[k] += 1
        if r.url is not None:
            urls[k].add(r.url)
    out = {(r.day, r.source): r for r in jobs.approx_daily_distinct_reports(spark, folder).collect()}
    assert set(out) == set(exact_rows)
    for k, r in out.items():
        n = len(urls[k])
        assert r.exact_rows == exact_rows[k]
        assert (r.approx_urls == n) if n < 100 else abs(r.approx_urls - n) <= 0.05 * n


def test_approx_quantiles_bounds(spark, folder):
    lengths = defaultdict(list)
    for r in tables.raw_reports(spark, folder).collect():
        if r.source is not None and r.summary is not None:
            lengths[r.source].append(len(r.summary))
    out = {r.source: r for r in jobs.approx_summary_length_quantiles(spark, folder).collect()}
    assert set(out) == set(lengths)
    for s, vals in lengths.items():
        vals.sort()
        n = len(vals)
        assert out[s].n == n
        for q, v in ((0.5, out[s].p50), (0.9, out[s].p90), (0.99, out[s].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_approx_top_report_urls(spark, folder):
    counts = Counter(r.url for r in tables.raw_reports(spark, folder).collect() if r.url is not None)
    n = sum(counts.values())
    out = {r.url: r.est_rows for r in jobs.approx_top_report_urls(spark, folder).collect()}
    assert len(out) <= 20
    assert all(u in out for u, c in counts.items() if c > 0.02 * n)
    assert all(abs(out[u] - counts[u]) <= 0.005 * n for u in out)


def test_every_heavy_url_is_listed(spark):
    heavy = [(f"h{i:02}",) for i in range(30) for _ in range(30)]
    light = [(f"l{i:03}",) for i in range(100)]
    urls = spark.createDataFrame(heavy + light + [(None,)] * 500, "url string")
    assert {r.url: r.est_rows for r in approx.approx_top_report_urls(urls).collect()} == {u: 30 for u, in heavy}
    assert approx.approx_top_report_urls(urls.where("url like 'l%'")).count() == 20


def test_raw_hourly_sink(spark, folder):
    raw = [r.asDict() for r in tables.raw_reports(spark, folder).collect()]
    latest = {}
    for r in raw:
        h = r["run_ts"].strftime("%Y-%m-%d_%H00")
        latest[h] = max(latest.get(h, r["run_ts"]), r["run_ts"])
    cols = ["source", "title", "summary", "url", "published_date", "collected_at", "confirmed_cases",
            "confirmed_deaths", "country", "state_province", "strain", "data_type", "run_ts", "row_pos"]
    want = Counter()
    for r in raw:
        h = r["run_ts"].strftime("%Y-%m-%d_%H00")
        if r["run_ts"] == latest[h]:
            want[tuple(norm(None if r[c] == "" else r[c]) for c in cols) + (h,)] += 1
    got = rows_of(jobs.raw_hourly_sink(spark, folder))
    assert got == want, diff(got, want)


def test_stale_feed_alert(spark, folder):
    resp = [r.asDict() for r in tables.responses(spark, folder).collect()]
    t = max(r["run_ts"] for r in resp)
    per = defaultdict(lambda: [None, None])
    for (run, seq), atts in pyref_ingest.fetches(resp).items():
        last = atts[-1]
        p = per[last["url"]]
        p[0] = run if p[0] is None else max(p[0], run)
        if last["status"] == 200 and last["error"] is None:
            p[1] = run if p[1] is None else max(p[1], run)
    want = Counter()
    for u, (lf, lo) in per.items():
        if lo is None or lo < t - timedelta(hours=24):
            want[(u, norm(lf), norm(lo), None if lo is None else round((t - lo).total_seconds() / 3600, 9))] += 1
    got = rows_of(jobs.stale_feed_alert(spark, folder))
    assert got == want, diff(got, want)


def test_endpoint_diagnosis(spark, folder):
    resp = [r.asDict() for r in tables.responses(spark, folder).collect()]
    probes = [r for r in resp if r["role"] == "probe"]
    want = Counter()
    for run, seq, url, first, retry, verdict, n, titles in pyref_ingest.feed_health(
            [r for r in probes if r["source"] == "DIAG_RSS"]):
        want[(norm(run), seq, url, "feed", first, retry, verdict, n, titles)] += 1
    for run, seq, att, url, status, verdict, n, keys in pyref_ingest.json_shape(
            [r for r in probes if r["source"] == "DIAG_JSON"]):
        want[(norm(run), seq, url, "json", status, None, verdict, n, keys)] += 1
    got = rows_of(jobs.endpoint_diagnosis(spark, folder))
    assert got == want, diff(got, want)


def test_text_tidy_and_strain_tag(spark, folder):
    raw = [r.asDict() for r in tables.raw_reports(spark, folder).collect()]

    def tidy(v):
        return None if v is None or v == "" else v.strip()

    def cut(r):
        n = {"WHO_RSS": 600, "WHO_DON": 800}.get(r["source"])
        return r["summary"] if n is None or r["summary"] is None else r["summary"][:n]

    want = Counter((r["source_file"], r["row_pos"], tidy(r["title"]), tidy(r["state_province"]), cut(r)) for r in raw)
    assert rows_of(jobs.text_tidy(spark, folder)) == want
    tags = Counter((r["source_file"], r["row_pos"],
                    "Andes" if "andes" in ((r["title"] or "") + (r["summary"] or "")).lower() else "Unknown")
                   for r in raw)
    assert rows_of(jobs.strain_tag(spark, folder)) == tags
