"""Hand-built vectors for the column rules and operators, odd rows included."""

import pytest
from pyspark.sql import functions as F

from epiflow.functions.markup import report_page, rss_items, csv_records
from epiflow.operators import analytics, clean, merge
from epiflow.operators.gazetteer import Gazetteer

RAW_DDL = ("source string, title string, summary string, url string, published_date string, "
           "collected_at string, confirmed_cases bigint, confirmed_deaths bigint, country string, "
           "state_province string, strain string, data_type string, source_file string, row_pos bigint")


# A short gazetteer made up for these tests: priority, alias, country.
ALIASES = [(1, "usa", "United States"), (2, "u.s.", "United States"), (3, "u.s.a.", "United States"), (4, "united states", "United States"),
           (5, "us", "United States"), (6, "argentina", "Argentina"), (7, "chile", "Chile"), (8, "brazil", "Brazil"),
           (9, "brasil", "Brazil"), (10, "panama", "Panama"), (11, "peru", "Peru"), (12, "global", "Global"),
           (13, "multi-country", "Multi-country")]


def default_gazetteer(spark):
    return spark.createDataFrame(ALIASES, "priority int, alias string, country string")


def raw(spark, rows):
    base = dict(source="WHO_RSS", title=None, summary=None, url=None, published_date=None, collected_at=None,
                confirmed_cases=None, confirmed_deaths=None, country=None, state_province=None, strain=None,
                data_type="news_item", source_file="f.csv", row_pos=0)
    cols = [c.split()[0] for c in RAW_DDL.split(", ")]
    return spark.createDataFrame([tuple({**base, **r, "row_pos": i}[c] for c in cols) for i, r in enumerate(rows)],
                                 RAW_DDL)


COUNT_VECTORS = [
    ("12 Confirmed Cases and 2 deaths", 12, 2),
    ("6 laboratory-confirmed cases", 6, None),
    ("a total of 9 human cases; 4 people have died", 9, 4),
    ("5 suspected cases and 2 confirmed cases", 2, None),
    ("5 probable cases", 5, None),
    ("3 fatal cases", None, 3),
    ("cases: 12, deaths: 4", 12, 4),
    ("cases: 12 deaths: 4", 12, 12),
    ("1,234 cases", 234, None),
    ("in 2025 cases rose", 2025, None),
    ("eight cases, two deaths", None, None),
    ("7 cases", 7, None),
    ("99999999999999999999 cases", None, None),
    ("", None, None),
    (None, None, None),
]


def test_count_extraction(spark):
    df = clean.count_backfill(raw(spark, [{"summary": s} for s, _, _ in COUNT_VECTORS]))
    got = [(r.confirmed_cases, r.confirmed_deaths) for r in df.orderBy("row_pos").collect()]
    assert got == [(c, d) for _, c, d in COUNT_VECTORS]


def test_given_count_wins_even_zero(spark):
    df = clean.count_backfill(raw(spark, [{"summary": "12 confirmed cases and 2 deaths", "confirmed_cases": 0}]))
    r = df.first()
    assert (r.confirmed_cases, r.confirmed_deaths) == (0, 2)


DATE_VECTORS = [
    ("2025-03-09T08:15:00", "2025-03-09"), ("2025-3-9", "2025-03-09"), ("9 mar 2025", "2025-03-09"),
    ("March 9, 2025", "2025-03-09"), ("Sun, 09 Mar 2025 23:30:00 -0500", "2025-03-09"),
    ("Sun, 09 Mar 2025 23:30:00 GMT", "2025-03-09"), ("Sun, 09 Mar 2025 23:30:00 Z", "2025-03-09"),
    ("Mon, 09 Mar 2025 23:30:00 +05:30", "2025-03-09"),
    ("2025-03-09T08:15:00.123456", "2025-03-09T08:15:00.123456"), ("2025-03-09 08:15:00", "2025-03-09 08:15:00"),
    ("9 March 2025", "9 March 2025"), ("Mar 9, 2025", "Mar 9, 2025"), ("2025-02-30", "2025-02-30"),
    ("  2025-03-09 ", "2025-03-09"), ("   ", ""), ("", None), (None, None),
    ("2025-03-09T24:00:00", "2025-03-09T24:00:00"),
]


def test_date_normalize(spark):
    df = clean.date_normalize(raw(spark, [{"published_date": s} for s, _ in DATE_VECTORS]), ["published_date"])
    got = [r.published_date for r in df.orderBy("row_pos").collect()]
    assert got == [w for _, w in DATE_VECTORS]


COUNTRY_VECTORS = [
    ("  U.S.A. ", "any", "United States"), ("BRASIL", "any", "Brazil"), ("guinea-bissau", "", "Guinea-Bissau"),
    ("côte d'ivoire", "", "Côte D'Ivoire"), ("MULTI-COUNTRY", "", "Multi-country"),
    (None, "Alert in Peru and Chile", "Chile"), (None, "Virus alert in Chile", "United States"),
    ("   ", "Alert in Panama", "Panama"), ("", "Alert in Panama", "Panama"), (None, "Alert in Norway", None),
]


def test_country(spark):
    rows = [{"country": c, "title": t} for c, t, _ in COUNTRY_VECTORS]
    df = clean.country_from_text(raw(spark, rows), Gazetteer(default_gazetteer(spark)))
    assert [r.country for r in df.orderBy("row_pos").collect()] == [w for _, _, w in COUNTRY_VECTORS]


def test_country_whole_words(spark):
    df = clean.country_from_text(raw(spark, [{"title": "Virus alert in Chile"}]),
                                 Gazetteer(default_gazetteer(spark)), whole_words=True)
    assert df.first().country == "Chile"


def test_cdc_unknown_country_defaults(spark):
    df = clean.clean_reports(raw(spark, [{"source": "CDC_API", "title": "Alert in Norway", "summary": "not json"},
                                         {"source": "cdc_api", "title": "Alert in Norway"}]),
                             default_gazetteer(spark))
    assert [r.country for r in df.orderBy("row_pos").collect()] == ["United States", None]


def test_cdc_overrides(spark):
    payload = '{"state": " Utah ", "group": "Hantavirus", "start_date": "2025-3-9"}'
    df = clean.clean_reports(raw(spark, [{"source": "CDC_API", "summary": payload, "state_province": "x"},
                                         {"source": "cdc_api", "summary": payload, "state_province": "x"}]),
                             default_gazetteer(spark)).orderBy("row_pos").collect()
    assert (df[0].state_province, df[0].strain, df[0].published_date) == ("Utah", "Hantavirus", "2025-03-09")
    assert (df[1].state_province, df[1].strain, df[1].published_date) == ("x", None, None)


RATE_VECTORS = [(7, 3, 42.9), (16, 1, 6.2), (2000, 1, 0.1), (2000, 3, 0.1), (2, 25, 1250.0), (5, 0, None),
                (0, 1, None), (None, 1, None)]


def test_fatality_rate(spark):
    rows = [{"confirmed_cases": c, "confirmed_deaths": d} for c, d, _ in RATE_VECTORS]
    df = clean.fatality_rate(raw(spark, rows))
    assert [r.case_fatality_rate for r in df.orderBy("row_pos").collect()] == [w for _, _, w in RATE_VECTORS]


def test_html_nesting_and_text():
    assert report_page("<p>Now <b>4</b> cases</p><p>More</p>") == \
        {"title": None, "paragraphs": "Now4cases More", "date": None}
    assert report_page("<div><p>a<p>b</p></div>")["paragraphs"] == "ab b"
    page = ("<html><head><script>var t = '</p>';</script><style>p{}</style></head><body><!-- c -->"
            "<h1> A &amp; B\n</h1><span class='Pub-DATE x'> 1 May 2026 </span><p>x<br>y</p><p></p></body></html>")
    assert report_page(page) == {"title": "A & B", "paragraphs": "xy ", "date": "1 May 2026"}


def test_rss_items():
    # made-up feed for the test
    feed = ("<?xml version='1.0'?><rss version='2.0'><channel><item><title>A &amp; B</title>"
            "<description><![CDATA[<b>hanta</b>]]></description><link>u</link></item><item/></channel></rss>")
    items = rss_items(feed)
    assert items[0] == {"title": "A & B", "has_title": True, "description": "<b>hanta</b>", "link": "u",
                        "pub_date": ""}
    assert items[1]["has_title"] is False
    assert rss_items("<rss><channel><item>") is None
    assert rss_items("<feed xmlns='http://www.w3.org/2005/Atom'></feed>") is None
    assert rss_items("<rss version='2.0'><channel></channel></rss>") == []


def test_csv_records():
    # made-up snapshot file for the test
    content = '﻿url,title\r\nu1,"a ""b"", c"\r\nu2,"line\nbreak"\r\n'.encode("utf-8")
    status, header, rows = csv_records(content)
    assert (status, header, list(rows)) == ("loaded", ["url", "title"], [["u1", 'a "b", c'], ["u2", "line\nbreak"]])
    assert csv_records(b"")[0] == "empty"
    assert csv_records(b"\xff\xfe")[0] == "invalid_utf8"


def test_upsert_last_wins_whole_and_nulls_collapse(spark):
    cols = "url string, confirmed_cases bigint, title string, source_file string, row_pos bigint"
    master = spark.createDataFrame([("u", 5, "old", "m", 0), ("", 1, "e", "m", 1)], cols)
    batch = spark.createDataFrame([("u", None, "new", "b1", 0), (None, 2, "n", "b1", 1), ("u", 7, "x", "a0", 5)],
                                  cols)
    pad = {c: F.lit(None).cast(t) for c, t in [("source", "string"), ("data_type", "string"),
                                                ("strain", "string"), ("confirmed_deaths", "bigint"),
                                                ("country", "string"), ("state_province", "string"),
                                                ("published_date", "string"), ("collected_at", "string"),
                                                ("case_fatality_rate", "double"), ("cdc_group", "string"),
                                                ("cdc_state", "string"), ("cdc_start_date", "string"),
                                                ("cdc_end_date", "string"), ("cdc_sex", "string"),
                                                ("cdc_data_as_of", "string")]}
    out = merge.master_upsert(master.withColumns(pad), batch.withColumns(pad))
    got = {r.url: (r.confirmed_cases, r.title) for r in out.collect()}
    assert got == {"u": (None, "new"), None: (2, "n")}


def test_dashboard_cards_and_totals(spark):
    cols = "strain string, confirmed_cases bigint, confirmed_deaths bigint, country string"
    m = spark.createDataFrame([("Andes", 1, 0, "Multi-country"), ("Andes", 7, 3, "Multi-country"),
                               ("Andes", 2, 1, "Argentina"), ("Andes", 1, 0, "Multi-country"),
                               ("Unknown", 50, 0, None)], cols).where(F.col("strain") == "Andes")
    card = analytics.dashboard_cards(m).first()
    assert (card.total_cases, card.total_deaths, card.fatality_rate, card.primary_strain) == (11, 4, 36.4, "Andes")
    by = {r.country: (r.total_cases, r.total_deaths, r.fatality_rate) for r in analytics.cases_by_country(m).collect()}
    assert by == {"Argentina": (2, 1, 50.0), "Multi-country": (9, 3, 33.3)}


@pytest.mark.parametrize("as_text,expected", [("7", 7), (" 12 ", 12), ("7.0", 7), ("", None), ("n/a", None),
                                              ("7.5", None)])
def test_whole_number(spark, as_text, expected):
    from epiflow.functions.counts import whole_number
    df = spark.createDataFrame([(as_text,)], "t string")
    assert df.select(whole_number("t").alias("v")).first().v == expected


def test_repeated_json_key_keeps_last_value(spark):
    df = clean.surveillance_json_unpack(raw(spark, [{"source": "CDC_API",
                                                     "summary": '{"group": "a", "group": "b", "sex": 1.5}'}]))
    r = df.first()
    assert (r.cdc_group, r.cdc_sex) == ("b", "1.5")


def test_counts_in_any_digits_and_blanks(spark):
    texts = ["１２ cases", "12\x1ccases", "5 suspected cases and 2 confirmed cases", "1,234 cases", "cases: 12 deaths: 4",
             "3 confirmed laboratory confirmed cases", "99999999999999999999 cases", "4 people have died", "eight cases", None]
    df = clean.extract_counts(raw(spark, [{"summary": t} for t in texts])).orderBy("row_pos")
    assert [tuple(r) for r in df.select("cases", "deaths").collect()] == [
        (12, None), (12, None), (2, None), (234, None), (12, 12), (3, None), (None, None), (None, 4), (None, None), (None, None)]


def test_keyword_filter_takes_columns_and_keywords(spark):
    from epiflow.operators.ingest import keyword_filter

    df = raw(spark, [{"title": "Measles", "summary": "a Cough"}, {"title": "cough"}, {"title": None}])
    assert keyword_filter(df, ["title"], ["COUGH"]).select("title").collect() == [("cough",)]
    assert keyword_filter(df, ["title", "summary"], ["cough"]).count() == 2
