"""Where the daily clean misreads a report's prose: countries that the text never names, and counts
that it states in another form.

Both look at the last version of each report only.
"""

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.stated import stated_counts
from ..functions.text import whole_word_pattern
from .clean import count_backfill, country_from_text, is_surveillance
from .gazetteer import Gazetteer


def last_versions(raw: DataFrame, *columns: str) -> DataFrame:
    """url and ``columns`` of the last row of each URL by (source_file, row_pos). Rows without a URL are left out."""
    last = F.max_by(F.struct(*columns), F.struct("source_file", "row_pos")).alias("last")
    return raw.where(F.col("url") != "").groupBy("url").agg(last).select("url", "last.*")


def named_countries(gazetteer: Gazetteer, text: Column) -> Column:
    """The distinct countries, sorted, of which ``text`` (lower case) has an alias as a whole word."""
    aliases: dict[str, list[str]] = {}
    for _, alias, country in gazetteer.rows:
        if alias and country is not None:
            aliases.setdefault(country, []).append(alias)
    found = [F.when(text.rlike("|".join(whole_word_pattern(a.lower()) for a in of)), F.lit(country))
             for country, of in sorted(aliases.items())]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def country_corrections(raw: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Reports shown in a country that their text doesn't name: url, old_country, countries (those it does name) and the
    counts that are shown in the wrong place.

    An alias may stand inside another word, as 'us' does in 'virus'. Reports with a given country and surveillance
    records aren't read from text and never appear."""
    last = last_versions(raw, "source", "country", "title", "summary", "confirmed_cases", "confirmed_deaths")
    blank = gazetteer.standardize(last, "country", "given") \
        .where((F.coalesce("given", F.lit("")) == "") & ~is_surveillance()).drop("given")
    text = F.lower(F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("summary", F.lit(""))))
    found = country_from_text(blank, gazetteer, out="old_country").where(F.col("old_country").isNotNull()) \
        .withColumn("countries", named_countries(gazetteer, text))
    return count_backfill(found.where(~F.array_contains("countries", F.col("old_country")))) \
        .select("url", "old_country", "countries", "confirmed_cases", "confirmed_deaths")


def count_corrections(raw: DataFrame) -> DataFrame:
    """Reports whose counts change when their prose is read with care: url, and both counts as the daily clean reads them
    and as the text states them. A given count always stays."""
    last = last_versions(raw, "summary", "confirmed_cases", "confirmed_deaths")
    given = last.withColumns({"given_cases": F.col("confirmed_cases"), "given_deaths": F.col("confirmed_deaths")})
    read = stated_counts(count_backfill(given), "summary", "stated_cases", "stated_deaths").select(
        "url", F.col("confirmed_cases").alias("old_cases"), F.coalesce("given_cases", "stated_cases").alias("new_cases"),
        F.col("confirmed_deaths").alias("old_deaths"), F.coalesce("given_deaths", "stated_deaths").alias("new_deaths"))
    return read.where(~F.col("old_cases").eqNullSafe(F.col("new_cases")) | ~F.col("old_deaths").eqNullSafe(F.col("new_deaths")))
