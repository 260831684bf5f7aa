"""Text expressions with the whitespace, case and length rules the reports need."""

from pyspark.sql import Column, functions as F

# The characters Python's str.isspace() accepts, as a regex class: ASCII whitespace,
# the information separators 1C-1F, NEL, no-break space and the Unicode space separators.
WS = r"[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# The same characters one by one, for trimming.
_BLANKS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"


def col(c):
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (null stays null)."""
    return F.btrim(col(c), F.lit(_BLANKS))


def tidy(c) -> Column:
    """Null or '' gives null; otherwise the stripped text (blanks only give '')."""
    c = col(c)
    return F.when(c != "", ustrip(c))


def title_case(c) -> Column:
    """Title case as Python's str.title(): a letter is upper-cased when it starts the
    text or follows a non-letter, and lower-cased otherwise ('guinea-bissau' ->
    'Guinea-Bissau'; Spark's initcap would give 'Guinea-bissau')."""
    runs = F.regexp_extract_all(col(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substr(r, F.lit(2))))),
        "",
    )


def head_chars(c, n: int) -> Column:
    """First ``n`` characters (code points)."""
    return F.substring(col(c), 1, n)


def contains_any(text, keywords) -> Column:
    """True when some keyword is a substring of ``text`` (null text never matches)."""
    text = col(text)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.coalesce(text.contains(k), F.lit(False))
    return cond


def lower_contains_any(c, keywords) -> Column:
    return contains_any(F.lower(col(c)), [k.lower() for k in keywords])


def whole_word_pattern(word: str) -> str:
    """Regex matching ``word`` literally when no letter or digit touches it."""
    return r"(?<![\p{L}\p{Nd}])\Q" + word.replace(r"\E", r"\E\\E\Q") + r"\E(?![\p{L}\p{Nd}])"
