"""Order-insensitive comparison of Spark results with DuckDB or Python results."""

import datetime
import math
from collections import Counter

TABLES = ["responses", "raw_reports", "raw_files", "master_prior", "curated_records", "gazetteer"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duckdb_rows(tables_dir, sql, columns):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(a: Counter, b: Counter, n=5):
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly reference ({sum((b - a).values())}): {only_b}"
