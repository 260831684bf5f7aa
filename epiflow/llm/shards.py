"""Shards of equal document counts along a Hilbert curve over several metadata columns.

Each column is quantised at its own quantiles. Documents are ordered by their cell's index on the
Hilbert curve and the order is cut into runs. Neighbours on the curve are neighbours in every
column, so a shard covers a narrow range of each, and a reader that filters on any of them can
skip most shards by their minima and maxima.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from .frames import fresh_name, map_arrow, numbered, stored

BITS = 5  # each column is cut into at most 2**BITS ranges


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Index on the Hilbert curve of integer points (a row each, ``bits`` bits a coordinate)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the rotations and reflections of every finer square
        low = (1 << level) - 1
        for k in range(n):
            up = (x[k] >> level & 1).astype(bool)
            swap = np.where(up, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(up, x[0] ^ low, x[0] ^ swap)
            x[k] ^= swap
    for k in range(1, n):  # Gray code
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            index = index << 1 | (x[k] >> level & 1)
    return index


def _ordered_number(df: DataFrame, column: str) -> Column:
    """A number that sorts as the column does: strings by their first seven bytes; null is lowest."""
    if dict(df.dtypes)[column] == "string":
        return F.coalesce(F.conv(F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("double"), F.lit(-1.0))
    return F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))


def curve_shards(docs: DataFrame, columns: list[str], shards: int, then_by: list[str], bits: int = BITS) -> DataFrame:
    """``docs`` with shard (from 0) and slot (from 0 without gaps): counts differ by one at most.

    Documents of one cell are ordered by ``then_by`` and then as they are stored, so a cell that
    holds most rows is still cut evenly, and no task ranks more than its own range."""
    _row, _curve, _part, _before, _rank = (fresh_name(docs, f"_{n}") for n in ("row", "curve", "part", "before", "rank"))
    numbers = [fresh_name(docs, f"_n{i}") for i in range(len(columns))]
    rows = numbered(docs, _row).withColumns({n: _ordered_number(docs, c) for n, c in zip(numbers, columns)})
    limits = rows.agg(*[F.percentile_approx(n, [k / (1 << bits) for k in range(1, 1 << bits)]) for n in numbers]).first()
    limits = [np.unique(np.array(cut or [], float)) for cut in limits]  # at most 2**bits - 1 for each column

    def index(batches):
        for batch in batches:
            # A column with few values has few ranges; they are spread over the curve's whole side.
            cells = [np.searchsorted(cut, batch.column(n).to_numpy(), "right") * ((1 << bits) - 1) // max(1, len(cut)) for n, cut in zip(numbers, limits)]
            yield {_row: batch.column(_row), _curve: hilbert_index(np.stack(cells, axis=1), bits)}

    curve = map_arrow(rows.select(_row, *numbers), index, f"`{_row}` long, `{_curve}` long")
    placed = rows.drop(*numbers).join(curve, _row)
    order = [_curve, *then_by, _row]
    dealt = stored(placed.repartitionByRange(*order).withColumn(_part, F.spark_partition_id()), "shards")
    sizes = dealt.groupBy(_part).count().orderBy(_part).collect()  # a row for each partition
    before = np.concatenate(([0], np.cumsum([r["count"] for r in sizes]))).tolist()
    total = before[-1]
    offsets = docs.sparkSession.createDataFrame([(r[_part], b) for r, b in zip(sizes, before)], f"`{_part}` int, `{_before}` long")
    ranked = dealt.join(F.broadcast(offsets), _part) \
        .withColumn(_rank, F.col(_before) + F.row_number().over(Window.partitionBy(_part).orderBy(*order)) - 1)
    # The first total % shards shards hold one document more.
    small, more = total // shards, total % shards
    head = more * (small + 1)
    rank = F.col(_rank)
    in_head = rank < head
    shard = F.when(in_head, F.floor(rank / (small + 1))).otherwise(more + F.floor((rank - head) / max(small, 1)))
    slot = F.when(in_head, F.pmod(rank, F.lit(small + 1))).otherwise(F.pmod(rank - head, F.lit(max(small, 1))))
    return ranked.withColumns({"shard": shard.cast("int"), "slot": slot.cast("long")}) \
        .drop(_part, _before, _rank, _curve, _row)
