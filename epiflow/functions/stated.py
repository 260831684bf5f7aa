"""Counts as prose states them: digits with or without thousands commas, or English number words.

The text is first brought into one form, in which every number is plain digits and everything that
only looks like a count is gone. What stands before or after a noun can then be read off, and the
largest statement wins, as a report that names parts and a total means the total.
"""

from pyspark.sql import Column, DataFrame, functions as F

from .text import WS, col

_ONES = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
_TEENS = ["ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen"]
_TENS = ["twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
NUMBER_WORDS = {word: value for value, word in enumerate(_ONES + _TEENS, 1)} \
    | {word: 10 * value for value, word in enumerate(_TENS, 2)} \
    | {f"{ten}{joint}{one}": 10 * t + o for t, ten in enumerate(_TENS, 2) for o, one in enumerate(_ONES, 1) for joint in "- "}

_WORD = f"(?:{'|'.join(_TENS)})(?:(?:-|{WS}+)(?:{'|'.join(_ONES)}))?|{'|'.join(reversed(_ONES + _TEENS))}"
_DIGITS = "[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+"
# A number stands alone: it is no part of a word, a range, a fraction or a larger number.
_ALONE_BEFORE = r"(?<![\p{L}\p{N}_])(?<![0-9][.,])(?<![-–/+])(?<!(?:hundred|thousand|million)(?: and)? )"
_ALONE_AFTER = r"(?![\p{L}\p{N}_%])(?![.,][0-9])(?![-–/'’][\p{L}\p{N}])"
NUMBER = f"{_ALONE_BEFORE}({_DIGITS}|{_WORD}){_ALONE_AFTER}"

_YEAR = rf"(?<![\p{{L}}\p{{N}}])in{WS}+[0-9]{{4}}(?![\p{{L}}\p{{N}}])(?!,[0-9])"
_BRACKETS = r"\((?:[^()]++|\([^()]*+\))*+\)"
_SURE, _UNSURE = "confirmed|laboratory|human", "suspected|probable"
_JOINT = f"(?:{WS}|-)+"
_END = r"(?![\p{L}\p{N}])"
SURE_CASES = f"{NUMBER}{WS}+(?:(?:{_SURE}){_JOINT})*cases?{_END}"
ANY_CASES = f"{NUMBER}{WS}+(?:(?:{_SURE}|{_UNSURE}){_JOINT})*cases?{_END}"
DEATHS = f"{NUMBER}{WS}+(?:deaths?|fatal|fatality|fatalities|(?:people{WS}+)?(?:have{WS}+)?died){_END}"
_COUNTED = r"(?<![\p{L}\p{N}])(?:case|death)s?"


def _after(noun: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}]){noun}s?:{WS}*{NUMBER}"


def _value(number: Column) -> Column:
    words = F.create_map(*[F.lit(x) for pair in NUMBER_WORDS.items() for x in pair])
    digits = F.replace(number, F.lit(","), F.lit("")).try_cast("long")
    return F.coalesce(digits, F.try_element_at(words, F.regexp_replace(number, f"{WS}+", " ")).cast("long"))


def _largest(text: Column, *patterns: str) -> Column:
    """The largest number that one of ``patterns`` finds as its group."""
    found = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in patterns])
    return F.array_max(F.transform(found, _value))


def stated_counts(df: DataFrame, text: str, cases_out: str, deaths_out: str) -> DataFrame:
    """Add the largest number of cases and of deaths that ``text`` states, null where it states none.

    Text in round brackets and years after 'in' don't count; suspected and probable cases do only if there are no
    others. A number after 'cases:' or 'deaths:' belongs to that noun and to no later one."""
    shown = F.regexp_replace(F.regexp_replace(F.lower(col(text)), _BRACKETS, " "), _YEAR, " ; ")
    df = df.withColumn("_stated_text", shown)
    # Numbers that a colon gives to one noun are taken out before the others are read.
    rest = F.regexp_replace("_stated_text", f"({_COUNTED}):{WS}*{NUMBER}", "$1 ; ")
    df = df.withColumn("_stated_rest", rest)
    whole, rest = F.col("_stated_text"), F.col("_stated_rest")
    after_cases, after_deaths = _largest(whole, _after("case")), _largest(whole, _after("death"))
    sure = F.greatest(_largest(rest, SURE_CASES), after_cases)
    return df.withColumns({cases_out: F.coalesce(sure, _largest(rest, ANY_CASES)),
                           deaths_out: F.greatest(_largest(rest, DEATHS), after_deaths)}).drop("_stated_text", "_stated_rest")
