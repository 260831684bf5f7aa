"""Raw-to-clean report transforms.

Each operator adds or rewrites columns of a raw report frame and keeps one row out
per row in; ``clean_reports`` chains them into the full clean shape. Everything is a
projection, so a scan, the cleaning and the next shuffle run as one stage.
"""

from pyspark.sql import DataFrame, functions as F

from ..functions import counts
from ..functions.dates import date_parts, iso_from_parts
from ..functions.jsonx import json_kind, strict_json
from ..functions.rates import case_fatality_rate
from ..functions.text import head_chars, tidy, ustrip
from ..schemas import CDC_COLUMNS, CDC_JSON_KEYS, CLEAN_COLUMNS
from ..vocabulary import SUMMARY_CHARS, SURVEILLANCE_MARKER
from .gazetteer import Gazetteer


def _gaz(gazetteer):
    return gazetteer if isinstance(gazetteer, Gazetteer) else Gazetteer(gazetteer)


def is_surveillance(source="source"):
    """Rows from the surveillance API: the source contains the marker, case-sensitive."""
    return F.coalesce(F.col(source).contains(SURVEILLANCE_MARKER), F.lit(False))


def country_standardize(df: DataFrame, gazetteer, column="country", out="country_std") -> DataFrame:
    """Map each country value to its standard name; unknown names are title-cased."""
    return _gaz(gazetteer).standardize(df, column, out)


def country_from_text(df: DataFrame, gazetteer, whole_words=False, out="country",
                      title="title", summary="summary") -> DataFrame:
    """Standardise the given country; where that is null or '', take the country of the
    first alias (by priority) found in the lower-cased title + ' ' + summary.

    By default an alias may occur inside a word, so 'us' in 'virus' matches;
    ``whole_words=True`` requires no letter or digit on either side."""
    gaz = _gaz(gazetteer)
    df = gaz.standardize(df, "country", "_country_std")
    df = df.withColumn("_country_text", F.lower(F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "),
                                                         F.coalesce(F.col(summary), F.lit("")))))
    needs_search = F.col("_country_std").isNull() | (F.col("_country_std") == "")
    df = gaz.search(df, "_country_text", "_country_found", whole_words, only_when=needs_search).drop("_country_text")
    return df.withColumn(out, F.when(needs_search, F.col("_country_found")).otherwise(F.col("_country_std"))) \
             .drop("_country_std", "_country_found")


def date_normalize(df: DataFrame, columns=("published_date", "collected_at"), out=None) -> DataFrame:
    """Rewrite dates in the six known layouts as yyyy-MM-dd; other text passes through
    stripped; null or '' gives null. ``out`` maps a column to a different output name.

    The stripped text and the parsed parts are staged as columns, so each regex runs once per value."""
    out = out or {}
    tmp = {c: (f"_dn_s_{i}", f"_dn_p_{i}") for i, c in enumerate(columns)}
    df = df.withColumns({tmp[c][0]: ustrip(c) for c in columns})
    df = df.withColumns({tmp[c][1]: date_parts(tmp[c][0]) for c in columns})
    df = df.withColumns({
        out.get(c, c): F.when(F.col(c) != "", F.coalesce(iso_from_parts(tmp[c][1]), F.col(tmp[c][0])))
        for c in columns})
    return df.drop(*[t for pair in tmp.values() for t in pair])


def extract_counts(df: DataFrame, text="summary", cases_out="cases", deaths_out="deaths") -> DataFrame:
    """Case and death counts read from ``text``: of the mentions in it the best-ranked kind wins, at
    its leftmost place; a value too large for a long gives null; null or '' text gives null."""
    low = F.col("_cb_low")
    df = df.withColumn("_cb_low", counts.readable(text)).withColumns({
        "_cb_c": counts.mentions(low, counts.CASE_MENTION, "case"),
        "_cb_d": counts.mentions(low, counts.DEATH_MENTION, "death", "fatal", "died"),
        "_cb_ca": counts.number_after(low, "case"), "_cb_da": counts.number_after(low, "death")})
    df = df.withColumns({cases_out: counts.ranked_cases(F.col("_cb_c"), F.col("_cb_ca")),
                         deaths_out: counts.ranked_deaths(F.col("_cb_d"), F.col("_cb_da"))})
    return df.drop("_cb_low", "_cb_c", "_cb_d", "_cb_ca", "_cb_da")


def count_backfill(df: DataFrame, text="summary") -> DataFrame:
    """A given count wins (zero included); each missing count is read from the text."""
    df = extract_counts(df, text, "_cb_cases", "_cb_deaths")
    return df.withColumns({"confirmed_cases": F.coalesce(F.col("confirmed_cases"), F.col("_cb_cases")),
                           "confirmed_deaths": F.coalesce(F.col("confirmed_deaths"), F.col("_cb_deaths"))}) \
             .drop("_cb_cases", "_cb_deaths")


def fatality_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("case_fatality_rate", case_fatality_rate("confirmed_cases", "confirmed_deaths"))


def strain_tag(df: DataFrame, columns=("title", "summary"), out="strain_tag") -> DataFrame:
    """'Andes' when the concatenated texts mention andes in any case, else 'Unknown'."""
    text = F.lower(F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in columns]))
    return df.withColumn(out, F.when(text.contains("andes"), "Andes").otherwise("Unknown"))


def surveillance_json_unpack(df: DataFrame, summary="summary") -> DataFrame:
    """Six cdc_* columns from the JSON object in the summary of surveillance rows.

    Strings are kept as is; other values as their JSON text; null or an absent key
    gives null. Rows that are not surveillance rows or whose summary is not exactly
    one JSON object get nulls. The summary is parsed once per row."""
    df = df.withColumn("_cdc_v", F.when(is_surveillance(), strict_json(summary)))
    df = df.withColumn("_cdc_obj", F.when(json_kind("_cdc_v") == "object", F.col("_cdc_v")))
    return df.withColumns({
        c: F.try_variant_get("_cdc_obj", f"$.{k}", "string") for c, k in zip(CDC_COLUMNS, CDC_JSON_KEYS)
    }).drop("_cdc_v", "_cdc_obj")


def surveillance_overrides(df: DataFrame) -> DataFrame:
    """On surveillance rows, take state, strain, a default country and a fallback date
    from the unpacked payload. Expects country (after text search) and the cdc_* columns.
    Dates may be normalised before or after; the fallback date is as written."""
    cdc = F.col("source").contains(SURVEILLANCE_MARKER)

    def given(c):
        return F.when(cdc & (F.col(c) != ""), F.col(c))

    dated = F.when(ustrip("published_date") != "", F.col("published_date"))
    return df.withColumns({
        "state_province": tidy(F.coalesce(given("cdc_state"), "state_province")),
        "strain": F.coalesce(given("cdc_group"), "strain"),
        "country": F.coalesce(F.nullif("country", F.lit("")), F.when(cdc, F.lit("United States")), "country"),
        "published_date": F.coalesce(dated, given("cdc_start_date"), "published_date"),
    })


def text_tidy(df: DataFrame) -> DataFrame:
    """Strip title and state; cut the summary to the stored length of its source."""
    summary = F.col("summary")
    for source, n in SUMMARY_CHARS.items():
        summary = F.when(F.col("source") == source, head_chars("summary", n)).otherwise(summary)
    return df.withColumns({"title": tidy("title"), "state_province": tidy("state_province"), "summary": summary})


def clean_reports(raw: DataFrame, gazetteer, whole_words=False, keep=("row_pos",)) -> DataFrame:
    """The whole raw-to-clean transform, one row out per row in; the summary is dropped.

    Returns the clean columns followed by ``keep`` (columns carried through unchanged)."""
    df = count_backfill(raw)
    df = surveillance_json_unpack(df)
    df = country_from_text(df, gazetteer, whole_words)
    df = surveillance_overrides(df)
    df = date_normalize(df)
    df = df.withColumn("title", tidy("title"))
    df = fatality_rate(df)
    return df.select(*CLEAN_COLUMNS, *[c for c in keep if c not in CLEAN_COLUMNS])
