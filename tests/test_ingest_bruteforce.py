"""Fetch-side queries against the plain-Python statement of their rules."""

import json
from collections import Counter

import pytest

from epiflow import jobs
from epiflow.sources import tables

from . import pyref_ingest as ref
from .compare import diff, norm


def responses(spark, folder):
    return [r.asDict() for r in tables.responses(spark, folder).collect()]


def got_rows(df, json_cols=()):
    out = Counter()
    for r in df.collect():
        vals = []
        for c, v in zip(df.columns, r):
            vals.append(ref.canon(json.loads(v)) if c in json_cols and v is not None else norm(v))
        out[tuple(vals)] += 1
    return out


def want_rows(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_rss_ingest(spark, folder):
    df = jobs.rss_ingest(spark, folder).select("run_ts", "fetch_seq", "item_pos", "title", "summary", "url",
                                                "published_date", "strain")
    got, want = got_rows(df), want_rows(ref.rss_rows(responses(spark, folder)))
    assert got == want, diff(got, want)


def test_json_api_ingest(spark, folder):
    df = jobs.json_api_ingest(spark, folder).select("run_ts", "role", "item_pos", "title", "summary", "url",
                                                     "published_date", "state_province")
    got, want = got_rows(df, {"summary"}), want_rows(ref.api_rows(responses(spark, folder)))
    assert got == want, diff(got, want)


def test_first_n_per_response(spark, folder):
    got = got_rows(jobs.first_n_per_response(spark, folder), {"item"})
    want = want_rows(ref.first_n(responses(spark, folder)))
    assert got == want, diff(got, want)


def test_field_filter(spark, folder):
    got, want = got_rows(jobs.field_filter(spark, folder)), want_rows(ref.field_filter(responses(spark, folder)))
    assert got == want, diff(got, want)


def test_json_shape_profile(spark, folder):
    got, want = got_rows(jobs.json_shape_profile(spark, folder)), want_rows(ref.json_shape(responses(spark, folder)))
    assert got == want, diff(got, want)


def test_feed_health(spark, folder):
    got, want = got_rows(jobs.feed_health(spark, folder)), want_rows(ref.feed_health(responses(spark, folder)))
    assert got == want, diff(got, want)


def test_record_keyword_filter(spark, folder):
    rows = []
    for r in ref.distinct(responses(spark, folder)):
        if r["source"] != "CDC_API" or r["role"] != "fallback" or r["status"] != 200 or r["error"] is not None:
            continue
        ok, v = ref.loads(r["body"])
        if ok and isinstance(v, list):
            rows += [(r["run_ts"], r["fetch_seq"], i, ref.canon(e)) for i, e in enumerate(v)
                     if ref.on_topic(json.dumps(e))]
    got, want = got_rows(jobs.record_keyword_filter(spark, folder), {"record"}), want_rows(rows)
    assert got == want, diff(got, want)


def test_source_union_counts(spark, folder):
    resp = responses(spark, folder)
    want = Counter()
    for run, seq, i, *_ in ref.rss_rows(resp):
        want[(run, 1, seq, i)] += 1
    for run, role, i, *_ in ref.api_rows(resp):
        want[(run, 3, ref.api_selection(resp)[run][1], i)] += 1
    df = jobs.source_union(spark, folder)
    got = got_rows(df.where("source_rank != 2").select("run_ts", "source_rank", "fetch_seq", "item_pos"))
    assert got == want_rows(list(want.elements())), diff(got, want_rows(list(want.elements())))
