"""Corrections to the daily clean and the star model, against plain-Python statements of their rules."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from epiflow import jobs
from epiflow.functions.stated import stated_counts
from epiflow.plans.star_model import DIMENSIONS, publish_star_model
from epiflow.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from epiflow.session import work_dir
from epiflow.sources import tables
from .compare import diff, norm

ONES = "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "_ _ twenty thirty forty fifty sixty seventy eighty ninety".split()


@pytest.fixture(params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def without_brackets(text):
    out, depth = [], 0
    for c in text:
        depth += c == "("
        if not depth:
            out.append(c)
        depth -= c == ")" and depth > 0
    return "".join(out)


def number(word):
    if re.fullmatch(r"\d+|\d{1,3}(,\d{3})+", word, re.ASCII):
        value = int(word.replace(",", ""))
        return value if value < 1 << 63 else None
    ten, _, one = word.partition("-")
    if ten in TENS[2:]:
        return 10 * TENS.index(ten) + (ONES.index(one) if one in ONES[1:10] else 0)
    return ONES.index(word) if word in ONES[1:] else None


def stated(text):
    """(cases, deaths) word by word; text of number words joined by a hyphen only."""
    words = without_brackets((text or "").lower()).split()
    sure, unsure, deaths = [], [], []
    for at, word in enumerate(words):
        before = words[at - 1] if at else ""
        value = number(word.rstrip(".,;")) if before in ("case:", "cases:", "death:", "deaths:") else number(word)
        if value is None or before == "in" and re.fullmatch(r"\d{4}", word):
            continue
        if before.endswith(":") and before[:-1] in ("case", "cases", "death", "deaths"):
            (sure if before.startswith("case") else deaths).append(value)
            continue
        behind = [w for part in words[at + 1:at + 8] for w in part.split("-")]
        doubtful = False
        while behind and behind[0] in ("confirmed", "laboratory", "human", "suspected", "probable"):
            doubtful |= behind.pop(0) in ("suspected", "probable")
        nouns = [re.match(r"\w*", w)[0] for w in behind[:3]] + [""] * 3
        if nouns[0] in ("case", "cases"):
            (unsure if doubtful else sure).append(value)
        plain = [re.match(r"\w*", w)[0] for w in words[at + 1:at + 4]] + [""] * 3
        if plain[0] == "people":
            plain = plain[1:] if "died" in plain[1:3] else [""]
        if plain[0] == "have":
            plain = plain[1:]
        if plain[0] in ("death", "deaths", "fatal", "fatality", "fatalities", "died"):
            deaths.append(value)
    return max(sure or unsure, default=None), max(deaths, default=None)


# Made-up sentences with the counts that they state.
SENTENCES = [
    ("Seven (two confirmed and five suspected) cases, including three deaths", 7, 3),
    ("1,234 cases of hantavirus and twenty-one fatalities", 1234, 21), ("In 2021 cases rose", None, None),
    ("Deaths: 37. Cases: 103.", 103, 37), ("cases: 12 deaths", 12, None), ("4 suspected cases, 2 confirmed cases", 2, None),
    ("4 suspected cases", 4, None), ("9 laboratory-confirmed cases; 2 people have died", 9, 2), ("covid-19 cases", None, None),
    ("3.5 cases and 10-15 deaths", None, None), ("99999999999999999999 cases", None, None), ("5 fatal cases", None, 5),
    ("2 of 6 cases, then 8 cases", 8, None), ("one hundred five cases", None, None), ("seventy  two cases", 72, None), ("", None, None),
    ("(a (nested 7 cases) remark) 3 cases", 3, None), ("ninety cases", 90, None), ("sixteen cases and six deaths", 16, 6), (None, None, None)]


def test_stated_counts_of_sentences(spark):
    df = stated_counts(spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(SENTENCES)], "i int, s string"), "s", "c", "d")
    assert {r.i: (r.c, r.d) for r in df.collect()} == {i: (c, d) for i, (_, c, d) in enumerate(SENTENCES)}


def named(text, gazetteer):
    found = set()
    for _, alias, country in gazetteer:
        at = text.find(alias)
        while at >= 0:
            if not text[:at][-1:].isalnum() and not text[at + len(alias):][:1].isalnum():
                found.add(country)
            at = text.find(alias, at + 1)
    return tuple(sorted(found))


def check_star(master, model):
    facts = {r.row_pos: r for r in model.facts.collect()}
    keys = {}
    for name, columns in DIMENSIONS.items():
        rows = getattr(model, name).collect()
        keys[name] = {r[f"{name}_key"]: tuple(r[c] for c in columns) for r in rows}
        assert len(keys[name]) == len(rows) == len(set(keys[name].values()))
    for r in master:
        fact = facts[r["row_pos"]]
        assert (fact.confirmed_cases, fact.confirmed_deaths) == (r["confirmed_cases"], r["confirmed_deaths"])
        for name, columns in DIMENSIONS.items():
            assert keys[name][fact[f"{name}_key"]] == tuple(r[c] for c in columns)
        try:
            day = date.fromisoformat(r["published_date"] or "") if len(r["published_date"] or "") == 10 else None
        except ValueError:
            day = None
        assert fact.day == day
    assert model.facts.count() == len(master)
    days, known = sorted(r.day for r in model.day.collect()), [f.day for f in facts.values() if f.day]
    assert days == ([min(known) + timedelta(k) for k in range((max(known) - min(known)).days + 1)] if known else [])


def test_star_model(spark, tables_dir):
    master = tables.master_prior(spark, tables_dir)
    check_star([r.asDict() for r in master.collect()], publish_star_model(master, work_dir(spark, "star")))


def test_star_model_tells_null_from_empty(spark):
    rows = [(0, "Chile", None, "2026-01-30"), (1, "Chile", "", "2026-02-02"), (2, None, "Chile", "2026-02-30"), (3, None, None, None),
            (4, "", "", " 2026-01-01"), (5, "Chile", None, "2026-1-1")]
    master = spark.createDataFrame([tuple({"country": c, "state_province": s, "published_date": d}.get(n) for n in CLEAN_COLUMNS) + (i,)
                                    for i, c, s, d in rows], StructType([*CLEAN_SCHEMA, StructField("row_pos", LongType())]))
    check_star([r.asDict() for r in master.collect()], publish_star_model(master, work_dir(spark, "star")))
    check_star([], publish_star_model(master.limit(0), work_dir(spark, "star")))
