"""Country gazetteer lookups: exact alias match and first alias found in text.

The gazetteer is a small fixed table of country aliases. It is compiled into the plan as
literals: a map for exact lookup and a priority-ordered CASE chain for text search, both
evaluated where the rows are, with no join.
"""

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.text import col, title_case, ustrip, whole_word_pattern


class Gazetteer:
    def __init__(self, df: DataFrame):
        self.rows, seen = [], set()
        for r in df.select(F.col("priority").cast("int"), "alias", "country").orderBy("priority", "alias").collect():
            if r.alias is not None and r.alias not in seen:
                seen.add(r.alias)
                self.rows.append((r.priority, r.alias, r.country))

    # exact lookup --------------------------------------------------------------------
    def standardize(self, df: DataFrame, value, out: str) -> DataFrame:
        """Add ``out``: null for null or ''; the alias's country when the stripped,
        lower-cased value equals an alias; else the stripped value in title case."""
        value = col(value)
        key = F.lower(ustrip(value))
        fallback = title_case(ustrip(value))
        hit = F.lit(None).cast("string")
        if self.rows:
            hit = F.try_element_at(F.create_map(*[F.lit(x) for _, a, c in self.rows for x in (a, c)]), key)
        return df.withColumn(out, F.when(value.isNotNull() & (value != ""), F.coalesce(hit, fallback)))

    # text search ----------------------------------------------------------------------
    def first_alias_expr(self, text: Column, whole_words: bool = False) -> Column:
        """Country of the first alias (by priority) occurring in ``text``, else null."""
        expr = None
        for _, alias, country in self.rows:
            hit = text.rlike(whole_word_pattern(alias)) if whole_words else text.contains(alias)
            expr = F.when(hit, F.lit(country)) if expr is None else expr.when(hit, F.lit(country))
        return F.lit(None).cast("string") if expr is None else expr

    def search(self, df: DataFrame, text, out: str, whole_words: bool = False, only_when=None) -> DataFrame:
        """Add ``out`` = country of the first alias found in ``text`` (evaluated only
        where ``only_when`` holds, when given)."""
        found = self.first_alias_expr(col(text), whole_words)
        return df.withColumn(out, found if only_when is None else F.when(only_when, found))
