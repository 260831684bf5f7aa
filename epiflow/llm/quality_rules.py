"""Quality rules with a bounded risk of rejecting good documents.

Rule features are computed with SQL functions only. The rules come in levels from lax to strict,
fixed in advance. Labelled documents are the holdout on which the levels are tested, for each
stratum (language): a level is certified when its share of wrongly rejected good documents is
shown to stay below the allowed risk by an exact binomial test. Levels are tested from lax to strict
up to the first failure, so the confidence needs correction for the number of strata only. The
strictest certified level is taken.

A stratum whose own labels certify no level takes the one certified on the labels of all strata
together. That bounds the share of good documents rejected over all strata, not within this one, so
it is taken only as far as the stratum's own labels don't speak against it.
"""

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame, functions as F

from .frames import fresh_name

SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# A document is rejected when one share exceeds its limit; each row is a level.
LIMITS = ("symbol_share", "capital_share", "dup_line_share", "repeat_share")
LEVELS = (
    (0.50, 0.90, 0.90, 0.90),
    (0.30, 0.80, 0.80, 0.80),
    (0.20, 0.70, 0.70, 0.70),
    (0.10, 0.60, 0.60, 0.60),
    (0.07, 0.50, 0.50, 0.50),
    (0.05, 0.40, 0.40, 0.40),
    (0.03, 0.30, 0.30, 0.30),
    (0.02, 0.20, 0.20, 0.20),
    (0.01, 0.15, 0.10, 0.10),
)
RISK = 0.01  # greatest share of good documents that may be rejected in a stratum
CONFIDENCE = 0.95
OTHERS = object()  # stands for all strata without labels


def _characters_without(text: str, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``features`` to every row; a null text counts as empty.

    Counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_lines.
    Repeated windows are found in the sorted hashes of a text's word windows, so the work for a
    text grows with its length times the logarithm of it, however often its words repeat."""
    taken = docs.columns
    _text, _words, _lines, _windows, _found, _features = (fresh_name(docs, f"_{n}") for n in ("text", "words", "lines", "windows", "found", "features"))
    df = docs.withColumn(_text, F.coalesce(F.col(text).cast("string"), F.lit(""))) \
        .withColumn(_words, F.filter(F.split(_text, SPACE_PATTERN), lambda w: w != "")) \
        .withColumn(_lines, F.filter(F.split(_text, "\n"), lambda line: F.translate(line, SPACES, "") != ""))
    windows = F.when(F.size(_words) >= WINDOW, F.transform(
        F.slice(_words, WINDOW, F.size(_words)),  # each window by its last word
        lambda w, i: F.struct(F.xxhash64(F.get(_words, i), F.get(_words, i + 1), w).alias("h"), i.alias("at"))))
    df = df.withColumn(_windows, F.sort_array(F.coalesce(windows, F.array().cast("array<struct<h:bigint,at:int>>"))))

    def twice(x, i):
        return (F.get(_windows, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(_windows, i + 1)["h"].eqNullSafe(x["h"]))

    df = df.withColumn(_found, F.sort_array(F.transform(F.filter(_windows, twice), lambda x: x["at"])))
    # Words that the found windows cover together: each adds the words up to the next one's start.
    covered = F.transform(_found, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(_found, i + 1) - at, F.lit(WINDOW))))
    features = F.struct(
        F.size(_words).cast("long").alias("n_words"),
        _characters_without(_text, SPACES).cast("long").alias("word_chars"),
        (F.length(_text) - _characters_without(_text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(_lines) - F.size(F.array_distinct(_lines))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
        (F.length(_text) - F.length(F.regexp_replace(_text, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        F.size(_lines).cast("long").alias("n_lines"))
    return df.withColumn(_features, features).select(*[docs[c] for c in taken], F.col(_features).alias("features"))


def _rejected(limits) -> Column:
    share = {"symbol_share": ("n_symbols", "word_chars"), "capital_share": ("n_capitals", "word_chars"),
             "dup_line_share": ("n_dup_lines", "n_lines"), "repeat_share": ("n_repeat_words", "n_words")}
    found = F.lit(False)
    for name, limit in zip(LIMITS, limits):
        part, whole = (F.col(f"features.{c}") for c in share[name])
        found = found | (part > limit * whole)
    return found


def binomial_tail(rejected: int, tested: int, risk: float) -> float:
    """Probability of at most ``rejected`` among ``tested`` when each has probability ``risk``."""
    return sum(exp(lgamma(tested + 1) - lgamma(k + 1) - lgamma(tested - k + 1) + k * log(risk) + (tested - k) * log1p(-risk))
               for k in range(rejected + 1))


def strictest_level(rejected: list[int], tested: int, risk: float, allowed: float) -> int | None:
    """The last level before the first that fails its test, of rejected good documents by level."""
    level = None
    for k, r in enumerate(rejected):
        if r > risk * tested or binomial_tail(r, tested, risk) > allowed:
            break
        level = k
    return level


def certified_levels(good: DataFrame, stratum: str = "lang", risk: float = RISK, confidence: float = CONFIDENCE) -> dict:
    """The level (index into LEVELS) of each stratum of ``good``: documents with ``features`` that are
    labelled good. None lets all pass; ``OTHERS`` has the level of strata without any label. One row
    of counts for each stratum reaches the driver.

    The allowed error is split over the strata and the test on all labels, so all levels hold together
    at ``confidence``."""
    counts = good.groupBy(F.col(stratum).alias("stratum")).agg(
        F.count(F.lit(1)).alias("tested"), F.array(*[F.count_if(_rejected(limits)) for limits in LEVELS]).alias("rejected")).collect()
    pooled = strictest_level([sum(r) for r in zip(*[row.rejected for row in counts])], sum(row.tested for row in counts),
                             risk, (1 - confidence) / (len(counts) + 1))
    chosen = {} if pooled is None else {OTHERS: pooled}
    for row in counts:
        level = strictest_level(row.rejected, row.tested, risk, (1 - confidence) / (len(counts) + 1))
        if level is None and pooled is not None:
            level = max((k for k in range(pooled + 1) if row.rejected[k] <= risk * row.tested), default=None)
        if level is not None or pooled is not None:
            chosen[row.stratum] = level
    return chosen


def accepted(levels: dict, stratum: str = "lang") -> Column:
    """True for rows, with ``features``, that the level of their stratum lets pass."""
    own = {value: level for value, level in levels.items() if value is not OTHERS}
    rejected = F.lit(False) if levels.get(OTHERS) is None else _rejected(LEVELS[levels[OTHERS]])
    for value, level in own.items():
        rejected = F.when(F.col(stratum).eqNullSafe(F.lit(value)), F.lit(False) if level is None else _rejected(LEVELS[level])) \
            .otherwise(rejected)
    return ~F.coalesce(rejected, F.lit(False))


def good_documents(featured: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``featured`` that ``labels`` (doc_id, quality, toxic) call good and not toxic."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    return featured.join(good, "doc_id", "left_semi")
