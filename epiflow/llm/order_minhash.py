"""Document fingerprints that are sensitive to edit distance: order MinHash, in SQL functions only.

A text's word k-mers are numbered by occurrence, so a repeated k-mer counts as often as it stands
there. For every component of the fingerprint, a random order of all k-mers picks two: the
minimal one, and the minimal one of the reversed order. The pair is hashed in the order in which
it stands in the text. Two texts agree in a component if they share both k-mers and their order,
so moving passages lowers the likeness as replacing them does.
"""

import random

from pyspark.sql import Column, DataFrame, Window, functions as F

COMPONENTS = 64
KMER_WORDS = 5
POSITION_BITS = 24  # of a packed k-mer; the other 40 bits are its hash
HASH_PART = -1 << POSITION_BITS
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
ORDERS = [random.Random(seed).getrandbits(64 - POSITION_BITS) << POSITION_BITS for seed in range(COMPONENTS)]
ORDERS = [x - (1 << 64) if x >> 63 else x for x in ORDERS]


def _hash_part(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(HASH_PART))


def _packed(hashed: Column, at: Column) -> Column:
    return _hash_part(hashed).bitwiseOR(at)


def packed_kmers(df: DataFrame, text: str, out: str, kmer_words: int = KMER_WORDS) -> DataFrame:
    """Add ``out``: for every k-mer of ``text`` a long of 40 bits of hash, occurrence number
    included, and its position. A text with fewer words is one k-mer."""
    words, places, kmers = f"{out}_words", f"{out}_places", f"{out}_kmers"
    df = df.withColumn(words, F.transform(F.split(text, SPACE_PATTERN), lambda w: F.xxhash64(w)))
    # Longer texts than 2**24 words have their positions scaled down to fit.
    df = df.withColumn(places, F.ceil(F.size(words) / (1 << POSITION_BITS)).cast("long"))

    def kmer(w, i):
        return _packed(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, kmer_words)]),
                       F.floor(i / F.col(places)).cast("long"))

    df = df.withColumn(kmers, F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (kmer_words - 1), F.lit(1))), kmer)))

    def numbered(x, i):
        """Equal k-mers are neighbours now: step back in halving strides to the first of them."""
        same = lambda at: _hash_part(F.get(kmers, at.cast("int"))).eqNullSafe(_hash_part(x))
        first = F.aggregate(F.lit([1 << b for b in range(29, -1, -1)]), i,
                            lambda at, stride: F.when((at >= stride) & same(at - stride), at - stride).otherwise(at))
        return F.when(same(i - 1), _packed(F.xxhash64(_hash_part(x), i - first), x.bitwiseAND(F.lit(~HASH_PART)))).otherwise(x)

    return df.withColumn(out, F.transform(kmers, numbered)).drop(words, places, kmers)


def fingerprints(kmers: DataFrame, keys: list[str], column: str) -> DataFrame:
    """``keys`` and fingerprint (64 components of four hex digits) from packed k-mers. Where the
    input is already dealt by one of the keys, nothing is shuffled."""
    # The outer form, as every text has a k-mer: for the inner one, Spark would filter out empty lists
    # first and build each list again inside that filter.
    picked = kmers.select(*keys, F.explode_outer(column).alias("packed")).groupBy(*keys).agg(
        *[F.expr(f"{f}(packed ^ {order}L) as {f}{j}") for j, order in enumerate(ORDERS) for f in ("min", "max")])
    # Of each order the two k-mers, first in the text first, hashed together.
    pairs = ", ".join(f"array(min{j} ^ {order}L, max{j} ^ {order}L)" for j, order in enumerate(ORDERS))
    place = ~HASH_PART
    hashed = (f"transform(pairs, p -> if(p[0] & {place}L <= p[1] & {place}L, xxhash64(p[0] & {HASH_PART}L, p[1] & {HASH_PART}L), "
              f"xxhash64(p[1] & {HASH_PART}L, p[0] & {HASH_PART}L)))")
    digits = f"array_join(transform({hashed}, h -> lpad(lower(hex(h & 65535)), 4, '0')), '')"
    return picked.select(*keys, F.expr(f"array({pairs}) as pairs")).select(*keys, F.expr(digits).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal components of two fingerprints, from 0 to 1."""
    return F.expr(f"size(filter(sequence(0, {COMPONENTS - 1}), j -> substring({a}, 4 * j + 1, 4) = substring({b}, 4 * j + 1, 4))) / {COMPONENTS}D")


def in_id_order(docs: DataFrame, rows_per_bucket: int = 2000) -> DataFrame:
    """Every row with next_row and next_text, those of the row that follows it by doc_id (then by
    row); the last row is followed by the first. Rows are dealt into buckets of neighbouring ids.

    Bucket limits are ids of the table. The rows with a bucket's lowest id also visit the bucket
    before, where they follow its last row. Null ids come first. Whatever columns a reader takes, the
    deal of the texts is the same, so several readers share one shuffle."""
    least = -(1 << 63)
    keyed = docs.select("row", F.coalesce("doc_id", F.lit(least)).alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = keyed.agg(F.count(F.lit(1)), F.min("key")).first()
    buckets = max(1, -(-found[0] // rows_per_bucket))
    limits = keyed.agg(F.percentile_approx("key", [k / buckets for k in range(1, buckets)], 10 * buckets)).first()[0] if buckets > 1 else []
    limits = sorted({*limits, found[1]}) if found[0] else [least]
    cuts, strides = F.lit(limits), [1 << b for b in range(len(limits).bit_length() - 1, -1, -1)]
    bucket = F.aggregate(F.lit(strides), F.lit(0), lambda at, stride: F.when(
        (at + stride < len(limits)) & (F.get(cuts, at + stride) <= F.col("key")), at + stride).otherwise(at))
    dealt = keyed.withColumn("bucket", bucket)
    before = F.when(F.get(cuts, "bucket") == F.col("key"), F.pmod(F.col("bucket") - 1, F.lit(len(limits))))
    visits = dealt.select("*", F.posexplode(F.filter(F.array("bucket", before), lambda b: b.isNotNull())).alias("visitor", "place")) \
        .drop("bucket").repartition(F.col("place"))
    order = Window.partitionBy("place").orderBy("visitor", "key", "row")
    return visits.withColumns({"next_row": F.lead("row").over(order), "next_text": F.lead("text").over(order)}) \
        .where("visitor = 0 and next_row is not null") \
        .select("place", "row", "next_row", F.nullif("key", F.lit(least)).alias("doc_id"), "text", "next_text")
