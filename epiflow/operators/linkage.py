"""Connected groups of master reports that describe the same item under different URLs.

Two URLs are linked when they share a page address (the URL up to its first '#',
except the surveillance dataset, whose fragments are positions) or carry the same
non-empty title after stripping and lower-casing. The graph is kept bipartite -- URL
to shared key -- so a key shared by millions of URLs is one node with many edges, never
a quadratic set of URL pairs.
"""

from pyspark.sql import DataFrame, functions as F

from ..functions.text import ustrip
from ..vocabulary import SURVEILLANCE_DATASET_URL
from .components import connected_components


def link_keys(master: DataFrame, dataset_url: str = SURVEILLANCE_DATASET_URL) -> DataFrame:
    """Edges (url, key) of the URL-to-key graph."""
    rows = master.where(F.col("url").isNotNull() & (F.col("url") != ""))
    base = F.substring_index("url", "#", 1)
    by_page = rows.select("url", F.when(base != dataset_url, F.concat(F.lit("p:"), base)).alias("key"))
    title = F.lower(ustrip("title"))
    by_title = rows.select("url", F.when(title != "", F.concat(F.lit("t:"), title)).alias("key"))
    return by_page.unionByName(by_title).where(F.col("key").isNotNull()).distinct()


def report_linkage_components(master: DataFrame) -> DataFrame:
    """One row per URL: component = smallest URL of its group, component_size."""
    # URLs sort before keys, so a component's smallest node is a URL.
    edges = link_keys(master).select(F.concat(F.lit("0"), "url").alias("a"), F.concat(F.lit("1"), "key").alias("b"))
    urls = connected_components(edges).where(F.col("node").startswith("0")) \
        .select(F.expr("substring(node, 2)").alias("url"), F.expr("substring(component, 2)").alias("label"))
    every = master.where("url <> ''").select("url").distinct()
    labels = every.join(urls, "url", "left").withColumn("label", F.coalesce("label", "url"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("url", F.col("label").alias("component"), "component_size")
