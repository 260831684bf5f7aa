"""Near-duplicate documents by 64-bit SimHash and exact tiled comparison.

Every text gets one fingerprint from its word shingles. Distinct fingerprints are dealt into
tiles by the population counts of their four 16-bit quarters. The summed difference of these
counts never exceeds the number of differing bits, so only tiles whose counts lie within the
radius are compared: bit by bit, in numpy, every fingerprint of one with every one of the
other. Comparison is exact; its cost grows with the square of the number of distinct
fingerprints, divided by about twenty through the skipped tile pairs.

A tile pair reports a spanning forest of its links, never all pairs, so a large group of near
copies yields as many links as members.
"""

from itertools import product

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

from ..operators.components import connected_components
from .frames import fresh_name, map_arrow, numbered, stored, with_row_id

HASH_SEED = 42
TILE_SIZE = 16384
QUARTERS = 4
COUNTS = 17  # a quarter has 0 to 16 set bits


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set when it is set in more than half of the hashes of the text's shingles:
    runs of ``shingle_words`` words, lower-cased (A-Z) and joined by one space. A text with
    fewer words is one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, (ends[shingle_words - 1:] - 1).tolist())],
                      np.uint64)
    total = np.zeros(64, np.int64)
    for block in np.split(hashes, range(65536, len(hashes), 65536)):
        total += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    """(row, doc_id, fingerprint as a signed long) of every row; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            values = [text_fingerprint(t or b"", shingle_words) for t in batch.column("text").to_pylist()]
            yield {"row": batch.column("row"), "doc_id": batch.column("doc_id"),
                   "fingerprint": np.array(values, np.uint64).view(np.int64)}

    return map_arrow(rows.select("row", F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")),
                     run, "row long, doc_id long, fingerprint long")


def spanning_links(left: np.ndarray, right: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the given ones, at most one for each node."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(label[left], label[right]):
            break
    moved = np.flatnonzero(label != np.arange(nodes))
    return moved, label[moved]


def _linked(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles."""
    found = []
    step = max(1, (1 << 18) // max(1, len(b)))
    for at in range(0, len(a), step):
        near = np.bitwise_count(a[at:at + step, None] ^ b) <= radius
        if near.any():
            i, j = np.nonzero(near)
            found.append(spanning_links(i + at, j + len(a), len(a) + len(b)))
    if not found:
        return a[:0], a[:0]
    nodes = np.concatenate([a, b])
    x, y = spanning_links(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), len(nodes))
    return nodes[x], nodes[y]


def _quarter_counts():
    return [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(0xFFFF))).cast("int")
            for q in range(QUARTERS)]


def fingerprint_links(distinct: DataFrame, radius: int, tile_size: int = TILE_SIZE) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``radius`` bits.

    The table of tile counts has at most 17**4 rows whatever the input, so it is broadcast."""
    cell = sum(c * COUNTS ** q for q, c in enumerate(_quarter_counts()))
    cells = distinct.select("fingerprint", cell.alias("cell"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile_size).cast("int").alias("tiles")).checkpoint()
    tiles = cells.join(F.broadcast(sizes), "cell") \
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int").alias("tile")) \
        .agg(F.collect_list("fingerprint").alias("members"))
    # Each unordered pair of count vectors once: the first difference that isn't zero is positive.
    steps = [list(d) for d in product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, d)) <= radius and next((x for x in d if x), 1) > 0]
    digits = [F.pmod(F.floor(F.col("cell") / COUNTS ** q), F.lit(COUNTS)).cast("int") for q in range(QUARTERS)]
    near = sizes.select("cell", F.array(*digits).alias("counts"), F.explode(F.lit(steps)).alias("step")) \
        .where(F.forall(F.zip_with("counts", "step", lambda c, x: c + x), lambda c: c.between(0, COUNTS - 1))) \
        .select("cell", (F.col("cell") + sum(F.col("step")[q] * COUNTS ** q for q in range(QUARTERS))).alias("other"))
    near = near.join(sizes.select(F.col("cell").alias("other"), "tiles"), "other") \
        .select("cell", "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other_tile"))
    # Comparing takes long for the few bytes that a tile has: a stated number of partitions keeps
    # adaptive execution from joining them by size.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    visits = tiles.join(near, "cell").where("cell <> other or tile <= other_tile") \
        .repartition(parts, "other", "other_tile")
    visited = tiles.select(F.col("cell").alias("other"), F.col("tile").alias("other_tile"),
                           F.col("members").alias("others")).repartition(parts, "other", "other_tile")
    pairs = visits.join(visited, ["other", "other_tile"])

    def run(batches):
        for batch in batches:
            lists = [batch.column(c) for c in ("members", "others")]
            (x, at_x), (y, at_y) = [(c.values.to_numpy(), c.offsets.tolist()) for c in lists]
            found = [_linked(x[at_x[i]:at_x[i + 1]], y[at_y[i]:at_y[i + 1]], radius) for i in range(len(batch))]
            if found:
                yield {"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])}

    return map_arrow(pairs.select("members", "others"), run, "a long, b long").where("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, fingerprint (16 hex digits), component_id (the
    smallest doc_id that links of at most ``radius`` bits reach, the row's own included) and
    keeper (true for one row of each component).

    Null and empty texts share fingerprint 0 and link like any other. A row without doc_id
    takes part; component_id is null only where no member has one."""
    return _groups(with_row_id(docs.select("doc_id", "text")), shingle_words, radius)


def _groups(rows: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    prints = stored(fingerprints(rows, shingle_words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    distinct = prints.groupBy("fingerprint").agg(F.min(order).alias("first")).checkpoint()
    linked = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(linked, distinct.fingerprint == linked.node, "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("least"))
    members = rooted.join(firsts, "root").select("fingerprint", "least")
    return prints.join(members, "fingerprint").select(
        "row", "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("least.doc_id").alias("component_id"), (F.col("row") == F.col("least.row")).alias("keeper"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id."""
    row = fresh_name(docs, "row")
    rows = numbered(docs, row)
    keepers = _groups(rows.select(F.col(row).alias("row"), "doc_id", "text"), shingle_words, radius).where("keeper").select(F.col("row").alias(row))
    return rows.join(keepers, row, "left_semi").drop(row)
