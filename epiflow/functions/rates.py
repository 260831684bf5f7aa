"""Fatality rates in percent, rounded to one decimal the way Python's round() does."""

from pyspark.sql import Column, functions as F

from .text import col


def round1(x) -> Column:
    """Round a double to one decimal by its exact binary value, ties to even.
    format_number rounds the exact value half-even; Spark's round() and bround()
    work on the decimal text and disagree with Python on values such as 6.25."""
    return F.replace(F.format_number(col(x), 1), F.lit(",")).cast("double")


def case_fatality_rate(cases, deaths) -> Column:
    """deaths / cases * 100 to one decimal when cases > 0 and deaths is non-null and
    non-zero; otherwise null. Not capped at 100."""
    cases, deaths = col(cases), col(deaths)
    return F.when((cases > 0) & (deaths != 0), round1(deaths / cases * 100))


def pooled_rate(total_cases, total_deaths) -> Column:
    """Ratio of sums in percent: null without cases, 0.0 without deaths."""
    total_cases, total_deaths = col(total_cases), col(total_deaths)
    return F.when(total_cases != 0, round1(total_deaths / total_cases * 100))
