"""Column layouts shared by all jobs.

RAW is the twelve-column shape every collector emits; CLEAN adds the cleaned
fields, the originating file and the six unpacked surveillance fields.
"""

from pyspark.sql import types as T

RAW_COLUMNS = [
    "source", "title", "summary", "url", "published_date", "collected_at",
    "confirmed_cases", "confirmed_deaths", "country", "state_province", "strain", "data_type",
]

RAW_TYPES = {c: "string" for c in RAW_COLUMNS}
RAW_TYPES.update(confirmed_cases="bigint", confirmed_deaths="bigint")

CDC_COLUMNS = ["cdc_group", "cdc_state", "cdc_start_date", "cdc_end_date", "cdc_sex", "cdc_data_as_of"]

# JSON keys of a surveillance record that feed the cdc_* columns, in column order.
CDC_JSON_KEYS = ["group", "state", "start_date", "end_date", "sex", "data_as_of"]

CLEAN_COLUMNS = [
    "source", "data_type", "url", "title", "strain", "confirmed_cases", "confirmed_deaths",
    "country", "state_province", "published_date", "collected_at", "case_fatality_rate",
    "source_file",
] + CDC_COLUMNS

CLEAN_TYPES = {c: "string" for c in CLEAN_COLUMNS}
CLEAN_TYPES.update(confirmed_cases="bigint", confirmed_deaths="bigint", case_fatality_rate="double")

CLEAN_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if CLEAN_TYPES[c] == "bigint"
                  else T.DoubleType() if CLEAN_TYPES[c] == "double" else T.StringType())
    for c in CLEAN_COLUMNS
])

RAW_REPORTS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if RAW_TYPES[c] == "bigint" else T.StringType()) for c in RAW_COLUMNS]
    + [
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_pos", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

RESPONSES_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def string_columns(df):
    """Names of the top-level string columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
