"""Date recognition: six written layouts to ISO ``yyyy-MM-dd``, anything else kept as text."""

from pyspark.sql import Column, functions as F

from .text import WS, col, ustrip

_MONTHS = ["january", "february", "march", "april", "may", "june", "july",
           "august", "september", "october", "november", "december"]
_MON = "(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
_MONTH = "(" + "|".join(_MONTHS) + ")"
_WEEKDAY = "(?:mon|tue|wed|thu|fri|sat|sun)"
_D12 = r"([0-9]{1,2})"
_Y4 = r"((?!0000)[0-9]{4})"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
# Offsets: +hhmm, -hhmm, +hh:mm, or an upper-case Z.
_OFFSET = "(?:(?-i:Z)|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])"

# Layouts as (pattern, rewrite of a full match to "year|month|day"). The patterns only let real times
# and offsets pass. Every blank in a layout matches one or more whitespace characters (B).
B = WS + "+"
_LAYOUTS = [
    (rf"(?i)^{_Y4}-{_D12}-{_D12}t{_TIME}$", "$1|$2|$3"),
    (rf"(?i)^{_Y4}-{_D12}-{_D12}$", "$1|$2|$3"),
    (rf"(?i)^{_WEEKDAY},{B}{_D12}{B}{_MON}{B}{_Y4}{B}{_TIME}{B}{_OFFSET}$", "$3|$2|$1"),
    (rf"(?i)^{_WEEKDAY},{B}{_D12}{B}{_MON}{B}{_Y4}{B}{_TIME}{B}gmt$", "$3|$2|$1"),
    (rf"(?i)^{_D12}{B}{_MON}{B}{_Y4}$", "$3|$2|$1"),
    (rf"(?i)^{_MONTH}{B}{_D12},{B}{_Y4}$", "$3|$1|$2"),
]


# All layouts as one anchored alternation; each layout keeps its own groups, so a
# rewrite that concatenates the matching groups of every layout yields the parts of
# whichever layout fit (groups of the other layouts are empty).
_ALL = "(?i)^(?:" + "|".join("(?:" + p[len("(?i)^"):-1] + ")" for p, _ in _LAYOUTS) + ")$"


def _rewrite_all():
    fields = [[] for _ in range(3)]
    base = 0
    for p, r in _LAYOUTS:
        for i, part in enumerate(r.split("|")):
            if part:
                fields[i].append("$" + str(base + int(part[1:])))
        base += _count_groups(p)
    return "|".join("".join(f) for f in fields)


def _count_groups(pattern):
    import re
    return re.compile(pattern.replace("(?i)", "").replace("(?-i:Z)", "Z")).groups


_ALL_REWRITE = _rewrite_all()


def date_parts(stripped) -> Column:
    """"year|month|day" as written when the stripped text fits a layout in full, else null."""
    s = col(stripped)
    return F.when(s.rlike(_ALL), F.regexp_replace(s, _ALL, _ALL_REWRITE))


def _MONTH_NUMBERS():
    """Every way to write a month and its two digits."""
    written = {f"{i:0{width}}": i for width in (1, 2) for i in range(1, 13)}
    written |= {n[:size]: i for i, n in enumerate(_MONTHS, 1) for size in (3, len(n))}
    return F.create_map(*[F.lit(x) for name, i in written.items() for x in (name, f"{i:02}")])


def iso_from_parts(parts) -> Column:
    """yyyy-MM-dd from ``date_parts`` when they form a real date, else null."""
    parts = col(parts)
    iso = F.concat_ws("-", F.substring(parts, 1, 4), F.try_element_at(_MONTH_NUMBERS(), F.lower(F.split_part(parts, F.lit("|"), F.lit(2)))),
                      F.lpad(F.substring_index(parts, "|", -1), 2, "0"))
    return F.date_format(F.try_to_date(iso, "yyyy-MM-dd"), "yyyy-MM-dd")


def iso_day(c) -> Column:
    """The date when ``c`` is a real calendar date written exactly as yyyy-MM-dd, else null."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(c, 1, 4) != "0000"),
                  F.try_to_date(c, "yyyy-MM-dd"))
