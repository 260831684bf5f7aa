"""Landed fetches to raw report rows.

``responses`` holds one row per fetch attempt (run_ts, source, role, url, fetch_seq,
attempt, status, body, error). Identical repeated rows are collapsed by the
aggregations below (a fetch attempt is identified by run_ts, fetch_seq, attempt).
Parsing happens once per payload; everything after it (explode, filters, positions,
per-run choices) is Spark SQL.
"""

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.jsonx import all_objects, array_elements, strict_json
from ..functions.markup import report_page_udf, rss_items_udf
from ..functions.text import head_chars, lower_contains_any
from ..vocabulary import (API_DATA_TYPE, API_SOURCE, DEFAULT_KEYWORDS, DEFAULT_PAGE_TITLE, PAGE_DATA_TYPE,
                          PAGE_SOURCE, RECORD_LIMITS, RSS_DATA_TYPE, RSS_SOURCE, SUMMARY_CHARS,
                          SURVEILLANCE_DATASET_URL)
from .merge import keep_first, keep_last

FETCH_KEY = ["run_ts", "fetch_seq"]
ATTEMPT_KEY = ["run_ts", "fetch_seq", "attempt"]

UNION_COLUMNS = ["run_ts", "source_rank", "fetch_seq", "item_pos", "source", "data_type", "title", "summary",
                 "url", "published_date", "country", "state_province", "strain"]


def _null(t="string"):
    return F.lit(None).cast(t)


def _andes(text):
    return F.when(F.lower(text).contains("andes"), "Andes").otherwise("Unknown")


def last_attempts(responses: DataFrame) -> DataFrame:
    """The highest attempt of every fetch (run_ts, fetch_seq)."""
    return keep_last(responses, FETCH_KEY, [F.col("attempt")])


def answered(df: DataFrame) -> DataFrame:
    return df.where((F.col("status") == 200) & F.col("error").isNull())


def status_filter(responses: DataFrame) -> DataFrame:
    """Fetches that answered HTTP 200 without error; rows unchanged, copies kept."""
    return answered(responses)


# ------------------------------------------------------------------------ news feed

def feed_items(responses: DataFrame, source=RSS_SOURCE) -> DataFrame:
    """Every item of the last attempt of each feed fetch, with its 0-based position.

    The status is not checked: any body that is well-formed RSS 2.0 yields its items."""
    parsed = responses.where(F.col("source") == source) \
                      .select(*FETCH_KEY, "attempt", rss_items_udf("body").alias("items"))
    parsed = last_attempts(parsed)
    return parsed.select(*FETCH_KEY, F.posexplode("items").alias("item_pos", "item")) \
                 .select(*FETCH_KEY, F.col("item_pos").cast("int"), "item.*")


def rss_ingest(responses: DataFrame, keywords=DEFAULT_KEYWORDS, items: DataFrame = None) -> DataFrame:
    """One raw row per on-topic feed item: a keyword is a substring of the lower-cased
    title or, separately, of the lower-cased full description."""
    items = feed_items(responses) if items is None else items
    on_topic = lower_contains_any("title", keywords) | lower_contains_any("description", keywords)
    return items.where(on_topic).select(
        *FETCH_KEY, "item_pos",
        F.lit(RSS_SOURCE).alias("source"), F.lit(RSS_DATA_TYPE).alias("data_type"),
        F.col("title"), head_chars("description", SUMMARY_CHARS[RSS_SOURCE]).alias("summary"),
        F.col("link").alias("url"), F.col("pub_date").alias("published_date"),
        _andes(F.concat("title", "description")).alias("strain"),
        _null().alias("country"), _null().alias("state_province"),
        _null("long").alias("confirmed_cases"), _null("long").alias("confirmed_deaths"))


# ---------------------------------------------------------------------- report pages

def html_report_ingest(responses: DataFrame) -> DataFrame:
    """One raw row per fetched report page: first h1, paragraph text, date span, strain."""
    pages = answered(responses.where(F.col("source") == PAGE_SOURCE)) \
        .select(*FETCH_KEY, "attempt", "url", report_page_udf("body").alias("page"))
    parsed = last_attempts(pages)
    return parsed.select(
        *FETCH_KEY, F.lit(PAGE_SOURCE).alias("source"), F.lit(PAGE_DATA_TYPE).alias("data_type"), "url",
        F.coalesce("page.title", F.lit(DEFAULT_PAGE_TITLE)).alias("title"),
        F.col("page.summary").alias("summary"),
        F.col("page.date").alias("published_date"), F.lit("Multi-country").alias("country"),
        F.when(F.col("page.andes"), "Andes").otherwise("Unknown").alias("strain"))


# ------------------------------------------------------------------- surveillance API

def _record_matches(e, keywords):
    return lower_contains_any(e, keywords)


def api_answers(responses: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per API fetch attempt, parsed where it is read: status, error, whether the body
    is a JSON array of objects, its length, and its capped records (first 1000 of a
    primary; of a fallback, those of its first 50 that mention a keyword)."""
    api = responses.where(F.col("source") == API_SOURCE) \
                   .select(*FETCH_KEY, "attempt", "role", "status", "error", "body")
    api = api.withColumn("_v", strict_json("body"))
    api = api.withColumns({"_elems": array_elements("_v", "body"), "objects": all_objects("_v")})
    records = (F.when(F.col("role") == "primary", F.slice("_elems", 1, RECORD_LIMITS["primary"]))
               .when(F.col("role") == "fallback",
                     F.filter(F.slice("_elems", 1, RECORD_LIMITS["fallback"]), lambda e: _record_matches(e, keywords))))
    return api.select(*FETCH_KEY, "attempt", "role", "status", "error", "objects",
                      F.size("_elems").alias("n"), records.alias("records"))


def fallback_select(responses: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per run, the primary API records (first 1000), or, when the primary answered with
    a non-200 status or an empty array, the keyword-filtered first 50 fallback records.

    A primary with an error, or a 200 body that is not a JSON array of objects, blocks
    the run: nothing is collected and the fallback is not consulted. Bodies are parsed
    before the per-run shuffle, so parsing runs with the scan's parallelism and only
    parsed records move."""
    answers = api_answers(responses, keywords)
    answer = F.struct("fetch_seq", "status", "error", "objects", "n", "records")

    def pick(role):
        first_fetch_last_attempt = F.struct(F.col("fetch_seq"), (-F.col("attempt")).alias("neg_attempt"))
        return F.min_by(answer, F.when(F.col("role") == role, first_fetch_last_attempt))

    runs = answers.groupBy("run_ts").agg(pick("primary").alias("p"), pick("fallback").alias("f"))
    p_answered = (F.col("p.status") == 200) & F.col("p.error").isNull()
    use = (F.when(F.col("p").isNull() | F.col("p.error").isNotNull(), "none")
           .when(p_answered & F.col("p.objects") & (F.col("p.n") > 0), "primary")
           .when(p_answered & F.col("p.objects"), "fallback")
           .when(p_answered, "none")
           .otherwise("fallback"))
    f_ok = F.col("f").isNotNull() & F.col("f.error").isNull() & (F.col("f.status") == 200) & F.col("f.objects")
    chosen = runs.withColumn("_use", use).select(
        "run_ts",
        F.when(F.col("_use") == "primary", F.struct(F.lit("primary").alias("role"), "p.fetch_seq", "p.records"))
         .when((F.col("_use") == "fallback") & f_ok,
               F.struct(F.lit("fallback").alias("role"), "f.fetch_seq", "f.records")).alias("c"))
    return chosen.select("run_ts", "c.role", "c.fetch_seq", F.posexplode("c.records").alias("item_pos", "record")) \
                 .select("run_ts", "role", "fetch_seq", F.col("item_pos").cast("int"), "record")


def _title_part(record, key):
    present = F.array_contains(F.json_object_keys(record), key)
    value = F.get_json_object(record, f"$.{key}")
    return F.when(~present, "?").when(value.isNull(), "None").otherwise(value)


def record_identity(selected: DataFrame) -> DataFrame:
    """Display title 'CDC | disease | state | start_date' ('?' for an absent key, 'None'
    for JSON null) and positional URL '<dataset>#<item_pos>' for each selected record."""
    record = F.col("record")
    return selected.withColumns({
        "title": F.concat_ws(" | ", F.lit("CDC"), _title_part(record, "disease"), _title_part(record, "state"),
                             _title_part(record, "start_date")),
        "url": F.concat(F.lit(SURVEILLANCE_DATASET_URL + "#"), F.col("item_pos").cast("string")),
    })


def json_api_ingest(responses: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """One raw row per selected surveillance record."""
    ided = record_identity(fallback_select(responses, keywords))
    return ided.select(
        "run_ts", "role", "fetch_seq", "item_pos", F.lit(API_SOURCE).alias("source"),
        F.lit(API_DATA_TYPE).alias("data_type"), "title", F.col("record").alias("summary"), "url",
        F.get_json_object("record", "$.data_as_of").alias("published_date"),
        F.lit("United States").alias("country"),
        F.get_json_object("record", "$.state").alias("state_province"), F.lit("Unknown").alias("strain"))


def json_array_items(responses: DataFrame, limits=None) -> DataFrame:
    """Elements of JSON-array answers (status 200, no error) with their positions, at most
    ``limits[role]`` of each answer. An attempt that was logged twice gives its elements twice."""
    ok = answered(responses).withColumn("_v", strict_json("body")).withColumn("_items", array_elements("_v", "body"))
    items = F.col("_items")
    if limits:
        cap = F.try_element_at(F.create_map(*[F.lit(x) for kv in limits.items() for x in kv]), F.col("role"))
        items = F.slice(items, F.lit(1), F.coalesce(cap, F.lit(2 ** 31 - 1)))
    return ok.select(*ATTEMPT_KEY, "role", F.posexplode(items).alias("item_pos", "item")) \
             .withColumn("item_pos", F.col("item_pos").cast("int"))


def _once(items: DataFrame) -> DataFrame:
    """Each element once, however often its attempt was logged."""
    return items.dropDuplicates([*ATTEMPT_KEY, "item_pos"])


def first_n_per_response(responses: DataFrame, limits=None) -> DataFrame:
    """Cap each JSON array answer at the record limit of its role."""
    return _once(json_array_items(responses, RECORD_LIMITS if limits is None else limits))


def record_keyword_filter(responses: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Fallback API records whose JSON text, key names included, mentions a keyword."""
    items = json_array_items(responses.where((F.col("source") == API_SOURCE) & (F.col("role") == "fallback")))
    return _once(items.where(_record_matches(F.col("item"), keywords))) \
        .select("run_ts", "fetch_seq", "item_pos", F.col("item").alias("record"))


def field_filter(responses: DataFrame, contains="HANTA", equals=None) -> DataFrame:
    """API records whose group contains ``contains`` (ignoring case) and, when set,
    whose disease equals ``equals``."""
    items = json_array_items(responses.where(F.col("source") == API_SOURCE)).select(
        *ATTEMPT_KEY, "item_pos", F.get_json_object("item", "$.group").alias("grp"),
        F.get_json_object("item", "$.disease").alias("disease"))
    cond = F.coalesce(F.upper("grp").contains(contains.upper()), F.lit(False))
    if equals is not None:
        cond = cond & F.coalesce(F.col("disease") == equals, F.lit(False))
    return _once(items.where(cond)).drop("attempt")


# --------------------------------------------------------------------- run assembly

def source_union(responses: DataFrame, keywords=DEFAULT_KEYWORDS, feed: DataFrame = None) -> DataFrame:
    """All feed (rank 1), page (rank 2) and API (rank 3) rows of every run, undeduplicated."""
    rss = rss_ingest(responses, keywords, items=feed).select(
        "run_ts", F.lit(1).alias("source_rank"), "fetch_seq", "item_pos", *UNION_COLUMNS[4:])
    pages = html_report_ingest(responses).select(
        "run_ts", F.lit(2).alias("source_rank"), "fetch_seq", F.lit(0).alias("item_pos"), "source", "data_type",
        "title", "summary", "url", "published_date", "country", _null().alias("state_province"), "strain")
    api = json_api_ingest(responses, keywords).select(
        "run_ts", F.lit(3).alias("source_rank"), "fetch_seq", "item_pos", *UNION_COLUMNS[4:])
    return rss.unionByName(pages).unionByName(api)


def collected_rows(union: DataFrame) -> DataFrame:
    """The rows of ``source_union`` that each collection run keeps: the first row per URL in the order
    (source_rank, fetch_seq, item_pos), with the run's file name and row positions.

    The per-run ranking window is bounded by the per-answer record caps. Columns that follow from others are added
    after it, so they are not shuffled."""
    kept = keep_first(union, ["run_ts", "url"], [F.col("source_rank"), F.col("fetch_seq"), F.col("item_pos")])
    order = Window.partitionBy("run_ts").orderBy("source_rank", "fetch_seq", "item_pos")
    return kept.withColumn("place", F.row_number().over(order)).select(
        "source", "title", "summary", "url", "published_date",
        F.date_format("run_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("collected_at"),
        _null("long").alias("confirmed_cases"), _null("long").alias("confirmed_deaths"),
        "country", "state_province", "strain", "data_type", "run_ts",
        F.concat(F.lit("outbreak_raw_"), F.date_format("run_ts", "yyyy-MM-dd_HH"), F.lit("00.csv")).alias("source_file"),
        (F.col("place") - 1).cast("long").alias("row_pos"))


def keyword_filter(df: DataFrame, columns=("title", "summary"), keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Rows with a keyword, in any case, inside the value of one of ``columns``; a null never matches."""
    found = F.lit(False)
    for column in columns:
        found = found | lower_contains_any(column, keywords)
    return df.where(found)
