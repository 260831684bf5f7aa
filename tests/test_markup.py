"""Payload parsers on hand-written input, made up for these tests."""

import random

import pandas as pd
import pyarrow as pa
import pytest

from epiflow.functions.markup import PART_CHARS, csv_file_rows, page_summary, report_page, report_page_udf, rss_items, rss_items_udf


def test_feed_that_declares_another_encoding():
    feed = "<?xml version='1.0' encoding='ISO-8859-1'?><rss><channel><item><title>Perú</title></item></channel></rss>"
    assert rss_items(feed)[0]["title"] == "Perú"


@pytest.mark.parametrize("parser", [rss_items_udf, report_page_udf])
def test_parsed_payloads_are_handed_on_in_parts(parser):
    body = "<rss><channel><item><title>" + "x" * (PART_CHARS // 3) + "</title></item></channel></rss>"
    parts = list(parser.func(iter([pa.array([body, None] * 7), pa.array([], pa.string()), pa.array([None])])))
    assert [len(p) for p in parts] == [5, 6, 3, 1]


def test_page_with_thousands_of_unclosed_paragraphs():
    page = report_page("<h1>Outbreak</h1>" + "<p>x" * 5000)
    assert page["title"] == "Outbreak"
    assert set(page["paragraphs"]) <= {"x", " "}


def test_a_page_summary_is_the_head_of_its_paragraphs():
    rng = random.Random(1)
    for _ in range(500):
        body = "".join(rng.choices(["<p>", "</p>", "<div>", "</div>", "An", "des ", "x" * 7, " ", "<b>y</b>", "<script>andes</script>", "<span class=Date>1"], k=rng.randint(0, 30)))
        page = report_page(body)
        for chars in (1, 5, 40):
            assert page_summary(body, chars) == {"title": page["title"], "date": page["date"], "summary": page["paragraphs"][:chars],
                                                 "andes": "andes" in page["paragraphs"].lower()}


def test_unclosed_paragraphs_take_linear_work():
    page = page_summary("<p>" + "word <p>" * 200_000 + "Andes", 800)
    assert len(page["summary"]) == 800 and page["andes"]


def test_csv_rows_are_handed_on_in_parts():
    files = pd.DataFrame({"file_name": ["a", "b", "c"], "content": [b"x,y\n" + b"1,2\n" * 25, b"", b"x\n3\n"]})
    frames = list(csv_file_rows([files], rows=10))
    assert [len(f) for f in frames] == [10, 10, 7]
    rows = pd.concat(frames)
    assert rows["row_pos"].tolist() == [*range(25), pd.NA, 0] and rows["status"].iloc[25] == "empty"
