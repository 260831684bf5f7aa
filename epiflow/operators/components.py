"""Connected components of a graph given as an edge table.

Edges are rewired towards the smallest node of their neighbourhood, alternately over all
neighbours (large star) and over the smaller ones (small star), until nothing changes.
The number of rounds grows with the logarithm of the longest chain. Every step is an
aggregation with map-side combine plus an equi-join that adaptive execution can split,
so a node with very many neighbours stays spread. Each round is checkpointed to the
shared checkpoint folder, which cuts the lineage and survives lost executors.
"""

from pyspark.sql import DataFrame, functions as F


def _star(pairs: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the smallest node among ``a`` and its neighbours."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(least, "a")


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) for every node of an edge; component is its smallest node.

    Edges are undirected and may repeat; an edge with a null end is ignored; a node whose
    only edge leads to itself is its own component."""
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    before = _state(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        pulled = _star(large)
        small = pulled.select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(pulled.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        current = small.checkpoint()
        after = _state(current)
        if after == before:
            break
        before = after
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return found.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
