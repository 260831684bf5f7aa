"""Merges, runs, files and per-run counts against plain-Python statements of their rules."""

import csv
import io
import json
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from epiflow import jobs
from epiflow.functions.markup import report_page
from epiflow.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from epiflow.sources import tables

from . import pyref_ingest
from .compare import diff, norm


@pytest.fixture(params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def got(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def want(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def blank_to_none(row):
    return {k: (None if v == "" else v) for k, v in row.items()}


def last_per_url(rows, key):
    best = {}
    for r in rows:
        u = r["url"]
        if u not in best or key(r) >= key(best[u]):
            best[u] = r
    return list(best.values())


def upserted(master, batch, batch_key):
    ordered = [(0, "", r["row_pos"], blank_to_none(r)) for r in master]
    ordered += [(1,) + batch_key(r) + (blank_to_none(r),) for r in batch]
    best = {}
    for o in sorted(ordered, key=lambda x: x[:3]):
        best[o[3]["url"]] = o[3]
    return list(best.values())


def whole(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    return int(d) if d == d.to_integral_value() and abs(d) < 2 ** 63 else None


def to_float(text):
    try:
        return float(text.strip()) if text is not None else None
    except ValueError:
        return None


def curated(spark, folder):
    out = []
    for r in tables.curated_records(spark, folder).collect():
        d = r.asDict()
        d.update(confirmed_cases=whole(d["confirmed_cases"]), confirmed_deaths=whole(d["confirmed_deaths"]),
                 case_fatality_rate=to_float(d["case_fatality_rate"]), collected_at="2026-09-01",
                 source_file="seed_data_manual.csv")
        d.update({c: None for c in CLEAN_COLUMNS if c.startswith("cdc_")})
        out.append(d)
    return out


def test_curated_load_and_publish(spark, folder):
    rows = curated(spark, folder)
    df = jobs.curated_load(spark, folder)
    assert got(df) == want(rows, df.columns)
    master = [r.asDict() for r in tables.master_prior(spark, folder).collect()]
    merged = upserted(master, rows, lambda r: ("", r["entry_seq"]))
    g, w = got(jobs.curated_seed_publish(spark, folder)), want(merged, CLEAN_COLUMNS)
    assert g == w, diff(g, w)


def csv_files(spark, folder):
    out = {}
    for r in tables.raw_files(spark, folder).collect():
        content = bytes(r.content)
        if not content:
            out[r.file_name] = ("empty", None, [])
            continue
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            out[r.file_name] = ("invalid_utf8", None, [])
            continue
        recs = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
        out[r.file_name] = ("loaded", recs[0] if recs else [], recs[1:])
    return out


def test_raw_csv_scan_and_stats(spark, folder):
    csv.field_size_limit(1 << 30)
    files = csv_files(spark, folder)
    rows = []
    for name, (status, header, recs) in files.items():
        for pos, rec in enumerate(recs):
            d = {"file_name": name, "row_pos": pos}
            for c in RAW_COLUMNS:
                v = rec[header.index(c)] if c in header and header.index(c) < len(rec) else None
                v = None if v == "" else v
                d[c] = whole(v) if c in ("confirmed_cases", "confirmed_deaths") else v
            rows.append(d)
    df = jobs.raw_csv_scan(spark, folder)
    g, w = got(df), want(rows, df.columns)
    assert g == w, diff(g, w)
    stats = [{"file_name": n, "status": s, "n_rows": len(r) if s == "loaded" else None,
              "n_columns": len(h) if s == "loaded" else None} for n, (s, h, r) in files.items()]
    df = jobs.file_load_stats(spark, folder)
    assert got(df) == want(stats, df.columns)


def test_collection_runs(spark, folder):
    resp = [r.asDict() for r in tables.responses(spark, folder).collect()]
    per_run = defaultdict(list)
    for run, seq, i, title, summary, url, pub, strain in pyref_ingest.rss_rows(resp):
        per_run[run].append(((1, seq, i), url))
    for (run, seq), atts in pyref_ingest.fetches([r for r in resp if r["source"] == "WHO_DON" and
                                                  r["status"] == 200 and r["error"] is None]).items():
        per_run[run].append(((2, seq, 0), atts[-1]["url"]))
    sel = pyref_ingest.api_selection(resp)
    for run, (role, seq, recs) in sel.items():
        for i, _ in enumerate(recs):
            per_run[run].append(((3, seq, i), f"{pyref_ingest.DATASET}#{i}"))
    kept = []
    for run, rows in per_run.items():
        seen = set()
        for order, url in sorted(rows, key=lambda x: x[0]):
            if url not in seen:
                seen.add(url)
                kept.append({"run_ts": run, "url": url, "row_pos": len(seen) - 1})
    df = jobs.hourly_collection(spark, folder)
    g, w = got(df, ["run_ts", "url", "row_pos"]), want(kept, ["run_ts", "url", "row_pos"])
    assert g == w, diff(g, w)
    feed_entries = Counter()
    for (run, seq), atts in pyref_ingest.fetches([r for r in resp if r["source"] == "WHO_RSS"]).items():
        feed_entries[run] += len(pyref_ingest.rss(atts[-1]["body"]) or [])
    counts = {run: Counter(o[0] for o, _ in rows) for run, rows in per_run.items()}
    summary = [{"run_ts": run, "feed_entries": feed_entries[run], "rss_rows": counts.get(run, {}).get(1, 0),
                "page_rows": counts.get(run, {}).get(2, 0), "api_rows": counts.get(run, {}).get(3, 0),
                "unique_rows": sum(1 for k in kept if k["run_ts"] == run)}
               for run in {r["run_ts"] for r in resp}]
    df = jobs.collection_summary(spark, folder)
    g, w = got(df), want(summary, df.columns)
    assert g == w, diff(g, w)


def test_html_report_ingest(spark, folder):
    resp = [r.asDict() for r in tables.responses(spark, folder).collect()]
    rows = []
    for (run, seq), atts in pyref_ingest.fetches([r for r in resp if r["source"] == "WHO_DON" and
                                                  r["status"] == 200 and r["error"] is None]).items():
        page = report_page(atts[-1]["body"])
        rows.append({"run_ts": run, "fetch_seq": seq, "url": atts[-1]["url"],
                     "title": page["title"] if page["title"] is not None else "WHO DON Report",
                     "summary": page["paragraphs"][:800], "published_date": page["date"],
                     "strain": "Andes" if "andes" in page["paragraphs"].lower() else "Unknown"})
    df = jobs.html_report_ingest(spark, folder)
    cols = list(rows[0]) if rows else ["run_ts"]
    assert got(df, cols) == want(rows, cols)


DEFAULTS = {"source": "Unknown", "strain": "Unknown", "data_type": "Unknown", "title": "", "summary": "", "url": "",
            "published_date": "", "collected_at": ""}


def conformed_csv(spark, folder):
    csv.field_size_limit(1 << 30)
    out = []
    for name, (status, header, recs) in csv_files(spark, folder).items():
        for pos, rec in enumerate(recs):
            d = {"source_file": name, "row_pos": pos}
            for c in RAW_COLUMNS:
                if c in header:
                    i = header.index(c)
                    v = rec[i] if i < len(rec) else None
                    v = None if v == "" else v
                    d[c] = whole(v) if c in ("confirmed_cases", "confirmed_deaths") else v
                else:
                    d[c] = DEFAULTS.get(c)
            out.append(d)
    return out


def test_raw_conform(spark, folder):
    rows = [dict(r, file_name=r["source_file"]) for r in conformed_csv(spark, folder)]
    df = jobs.raw_conform(spark, folder)
    g, w = got(df), want(rows, df.columns)
    assert g == w, diff(g, w)


def test_schema_drift_union(spark, folder):
    master = [r.asDict() for r in tables.master_prior(spark, folder).collect()]
    rows = [dict(r, entry_seq=None) for r in master] + [dict(r, row_pos=None) for r in curated(spark, folder)]
    df = jobs.schema_drift_union(spark, folder)
    g, w = got(df), want(rows, df.columns)
    assert g == w, diff(g, w)
