"""Case and death counts read out of report prose.

One pass over a text collects every number that stands before a noun of interest, with the words
between them. The ranked rules then only choose among these mentions; a number after the noun
('cases: 12') is looked for when no better mention exists."""

import sys
import unicodedata

from pyspark.sql import Column, functions as F

from .text import WS, col

# Decimal digits of all scripts and the ASCII digits that they stand for.
_DIGITS = [chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
_VALUES = "".join(str(unicodedata.decimal(c)) for c in _DIGITS)

_LAB = "laboratory[- ]confirmed"
_CASE_WORDS = ["human", "suspected", "probable", f"confirmed{WS}+{_LAB}", "confirmed", _LAB]
CASE_MENTION = f"[0-9]+{WS}+(?:(?:{'|'.join(_CASE_WORDS)}){WS}+)?case"
DEATH_MENTION = f"[0-9]+{WS}+(?:death|fatal|(?:people{WS}+)?(?:have{WS}+)?died)"


def readable(text) -> Column:
    """The text in lower case, with digits of any script as ASCII digits."""
    low = F.lower(col(text))
    return F.when(low.rlike(r"[\p{Nd}&&[^0-9]]"), F.translate(low, "".join(_DIGITS), _VALUES)).otherwise(low)


def mentions(low: Column, pattern: str, *words: str) -> Column:
    """All matches of ``pattern`` in a text that has one of ``words``; none otherwise."""
    present = F.lit(False)
    for word in words:
        present = present | low.contains(word)
    return F.when(present, F.regexp_extract_all(low, F.lit(pattern), F.lit(0)))


def number_after(low: Column, noun: str) -> Column:
    """The digits that follow the noun behind colons or white space; '' without any."""
    return F.when(low.contains(noun), F.regexp_extract(low, f"{noun}s?(?::|{WS})+([0-9]+)", 1)).otherwise("")


def _first(found: Column, *words: str) -> Column:
    """The first mention that has one of ``words``."""
    return F.get(F.filter(found, lambda m: F.greatest(*[m.contains(w) for w in words], F.lit(False))), 0)


def _leading_number(mention: Column) -> Column:
    return F.regexp_extract(mention, "^[0-9]+", 0)


def ranked_cases(found: Column, after: Column) -> Column:
    """Confirmed or unqualified cases, then human cases, then a number after the noun, then suspected
    or probable cases. A number too large for a long gives null."""
    plain = F.get(F.filter(found, lambda m: ~m.rlike("human|suspected|probable")), 0)
    chosen = F.coalesce(_leading_number(F.coalesce(plain, _first(found, "human"))), F.nullif(after, F.lit("")),
                        _leading_number(_first(found, "suspected", "probable")))
    return chosen.try_cast("long")


def ranked_deaths(found: Column, after: Column) -> Column:
    """Deaths, then fatal cases, then people who died, then a number after the noun."""
    mention = F.coalesce(_first(found, "death"), _first(found, "fatal"), _first(found, "died"))
    return F.coalesce(_leading_number(mention), F.nullif(after, F.lit(""))).try_cast("long")


def whole_number(text) -> Column:
    """Text read as a decimal number, kept when it is whole and fits a long, else null
    ('7', ' 12 ', '7.0' give 7 and 12; '', 'n/a', '7.5' give null)."""
    d = F.regexp_replace(col(text), r"(?U)^\s+|\s+$", "").try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast("long"))
