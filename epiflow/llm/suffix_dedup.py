"""Removal of long passages that already stand elsewhere in the corpus, exact to the byte.

A byte goes when it is part of a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or further up in the same one.

Every such string is dealt to a bucket by the smallest hash among its short substrings, so equal
strings meet in one bucket. Neighbouring strings mostly share that smallest hash and travel as one
stretch of text. Equal stretches are recognised whole, before the shuffle among what a task has
read and after it among what a bucket holds, so a passage that a third of all documents share
arrives as one stretch from each task. Where a smallest hash has more differing stretches than a
bucket should hold, as at the end of such a passage, where each document goes on differently, its
strings are dealt one by one, by a hash of the whole string. What is left, stretches that agree in part, is compared by
a suffix array built block by block: each block of suffixes is sorted by its first bytes, and
longer ties are resolved by ranks computed beforehand at the positions of a difference cover. The
memory needed depends on the block, not on how long the suffixes agree.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from .frames import fresh_name, map_arrow, numbered, stored
from .words import slices

LENGTH = 100
SUBSTRING = 20  # bytes of the short substrings whose hashes choose the bucket
BUCKET_BYTES = 8 << 20  # text for each bucket, about
CHUNK_BYTES = 12 << 20  # text looked at together before the shuffle
HASHED_BYTES = 1 << 20  # text hashed at a time; a multiple of the longest stretch
LONGEST_STRETCH = 1 << 15
STRINGS = 1 << 18  # single strings packed at a time
BLOCK = 1 << 18  # suffixes sorted at a time
NO_ID = -(1 << 63)

COVER_PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 is one between two of these
STEP = np.zeros((COVER_PERIOD, COVER_PERIOD), np.int64)  # [i, j]: how far on both i and j meet the cover
for _i in range(COVER_PERIOD):
    for _j in range(COVER_PERIOD):
        STEP[_i, _j] = next(d for d in range(COVER_PERIOD) if (_i + d) % COVER_PERIOD in COVER and (_j + d) % COVER_PERIOD in COVER)


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """At every position the next eight bytes as a big-endian number; bytes past the end are 0."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    out = np.empty(len(text) + 8, np.uint64)
    for r in range(8):
        part = padded[r:r + (len(padded) - r) // 8 * 8].view(">u8")
        target = out[r::8]
        target[:] = part[:len(target)]
    return out[:len(text)]


def smallest_substrings(text: np.ndarray, length: int) -> np.ndarray:
    """For the string that starts at every position: the smallest of its substrings' 40-bit hashes,
    and in the low 24 bits where that first stands."""
    words = eight_bytes(text)
    n = len(text) - SUBSTRING + 1
    h = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += words[8:n + 8]
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h += words[SUBSTRING - 8:n + SUBSTRING - 8]
    h *= np.uint64(0xCA5A826395121157)
    h &= np.uint64(~((1 << 24) - 1) & (1 << 64) - 1)
    h |= np.arange(n, dtype=np.uint64)
    span, width = length - SUBSTRING + 1, 1
    while 2 * width <= span:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    return np.minimum(h[:len(h) - (span - width)], h[span - width:]) if span > width else h


def stretches(text: np.ndarray, ends: np.ndarray, length: int):
    """Maximal runs of neighbouring strings of one document that share their smallest hash: first
    string, number of strings, hash, and whether the run may hold a string twice."""
    valid = np.ones(max(0, len(text) - length + 1), bool)
    for end in ends.tolist():
        valid[max(0, end - length + 1):end] = False
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)]
    for at in range(0, len(valid), HASHED_BYTES):
        least = smallest_substrings(text[at:at + HASHED_BYTES + length - 1], length)
        value, place, own = (least >> np.uint64(24)).astype(np.int64), least & np.uint64(0xFFFFFF), valid[at:at + HASHED_BYTES]
        cut = np.ones(len(least), bool)
        cut[1:] = (value[1:] != value[:-1]) | (own[1:] != own[:-1])
        cut[::LONGEST_STRETCH] = True
        first = np.flatnonzero(cut)
        count = np.diff(np.append(first, len(least)))
        keep = own[first]
        twice = place[first] != place[first + count - 1]
        found.append((first[keep] + at, count[keep], value[first[keep]], twice[keep]))
    return tuple(np.concatenate(part) for part in zip(*found))


def string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """40-bit hashes of the whole strings that start at every position."""
    out = np.zeros(max(0, len(text) - length + 1), np.int64)
    for at in range(0, len(out), HASHED_BYTES):
        words = eight_bytes(text[at:at + HASHED_BYTES + length - 1])
        n = len(words) - length + 1
        h = np.zeros(n, np.uint64)
        for offset in [*range(0, length - 8, 8), length - 8]:
            h = (h ^ words[offset:n + offset]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
        out[at:at + n] = h >> np.uint64(24)
    return out


def perhaps_repeated(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Of the strings at ``starts``, which ascend, those whose hash another one has. Equal strings always have equal hashes."""
    base, size = 0x9E3779B97F4A7C15, min(len(text), HASHED_BYTES + length - 1)
    powers, inverses = (np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(text), HASHED_BYTES):
        low, high = np.searchsorted(starts, (at, at + HASHED_BYTES))
        part, own = text[at:at + size], starts[low:high] - at
        sums = np.cumsum((part + np.uint64(1)) * powers[:len(part)], dtype=np.uint64)
        hashes[low:high] = (sums[own + length - 1] - np.where(own > 0, sums[own - 1], np.uint64(0))) * inverses[own]
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    del hashes
    found = np.zeros(len(starts), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return starts[found]


def _ranks(keys: list[np.ndarray]) -> np.ndarray:
    """Dense ranks of rows ordered by several keys, the first counting most."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def cover_ranks(n: int, words: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of a text's ``n`` suffixes at the cover's positions by at least ``depth`` bytes; others have 0."""
    places = np.flatnonzero(np.resize(np.isin(np.arange(COVER_PERIOD), COVER), n))
    rank = np.zeros(n + depth + 2 * COVER_PERIOD, np.int32)
    rank[places] = 1 + _ranks([words[places], words[places + 8], words[places + 16], words[places + COVER_PERIOD - 8]])
    known = COVER_PERIOD
    while known < depth:
        rank[places] = 1 + _ranks([rank[places], rank[places + known]])
        known *= 2
        if known < depth:
            rank = np.concatenate([rank, np.zeros(known, np.int32)])
    return rank


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, length: int, block: int = BLOCK):
    """The suffixes at ``starts`` in blocks, each in order of at least ``length`` bytes. Suffixes
    that agree in their first eight bytes stand in one block."""
    words = eight_bytes(np.concatenate([text, np.zeros(max(length, COVER_PERIOD), np.uint8)]))
    rank = cover_ranks(len(text), words, length)
    rng = np.random.default_rng(0)
    first = words[starts]
    limits = np.unique(np.sort(first[:: max(1, len(first) // 4096)])[:: max(1, 4096 * block // max(1, len(first)))])
    of = np.searchsorted(limits, first, "right").astype(np.int16)  # fewer than 8192 limits
    del first
    by_block = np.argsort(of, kind="stable")
    for chosen in np.split(by_block, np.flatnonzero(np.diff(of[by_block])) + 1):
        at = starts[chosen]
        group = _ranks([words[at], words[at + 8], words[at + 16], words[at + COVER_PERIOD - 8]])
        order = np.argsort(group, kind="stable")
        at, group = at[order], group[order]
        open_ = np.ones(len(at), bool)
        while True:  # three-way partition of every group of ties around a member of it
            edge = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            size = np.diff(np.append(edge, len(group)))
            active = np.repeat((size > 1) & open_[edge], size)
            if not active.any():
                break
            pivot = np.repeat(at[edge + (rng.random(len(edge)) * size).astype(np.int64)], size)[active]
            mine = at[active]
            step = STEP[mine % COVER_PERIOD, pivot % COVER_PERIOD]
            side = np.sign(rank[mine + step] - rank[pivot + step])
            key = np.repeat(edge, size) * 3
            key[active] += side + 1
            order = np.argsort(key, kind="stable")
            open_[active] &= side != 0
            at, group, open_ = at[order], key[order], open_[order]
            group = np.cumsum(np.append(0, group[1:] != group[:-1]))
        yield at, words


def repeated_strings(text: np.ndarray, starts: np.ndarray, priority: np.ndarray, length: int) -> np.ndarray:
    """Of the strings at ``starts``, those that equal one of lower priority number."""
    if not len(starts):
        return starts
    later, rank = [], np.zeros(len(text) + 1, priority.dtype)
    rank[starts] = priority
    for at, words in sorted_suffixes(text, starts, length):
        same = np.ones(len(at) - 1, bool)
        for offset in [*range(0, length - 8, 8), length - 8]:
            same &= words[at[1:] + offset] == words[at[:-1] + offset]
        edge = np.flatnonzero(np.append(True, ~same))
        least = np.minimum.reduceat(rank[at], edge)
        later.append(at[rank[at] != np.repeat(least, np.diff(np.append(edge, len(at))))])
    return np.sort(np.concatenate(later)) if later else starts[:0]


def _first_of_equals(texts: list[bytes]) -> np.ndarray:
    """Whether each text is the first of its kind."""
    seen: set[bytes] = set()
    add, size, out = seen.add, 0, np.zeros(len(texts), bool)
    for k, text in enumerate(texts):
        add(text)
        if len(seen) > size:
            size += 1
            out[k] = True
    return out


def _chunks(batches, length: int):
    """Texts of CHUNK_BYTES together, in order: lists of (doc_id, row, offset in the text, part of the text)."""
    held, size = [], 0
    for batch in (part for whole in batches for part in slices(whole, 64)):
        for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
            if text and len(text) >= length:
                # Longer texts are looked at in parts that overlap by a string less one byte.
                for at in range(0, len(text) - length + 1, CHUNK_BYTES):
                    part = text[at:at + CHUNK_BYTES + length - 1]
                    if held and size + len(part) > CHUNK_BYTES:
                        yield sorted(held, key=lambda x: x[:3])
                        held, size = [], 0
                    held.append((NO_ID if doc_id is None else doc_id, row, at, part))
                    size += len(part)
    if held:
        yield sorted(held, key=lambda x: x[:3])


def crowded_hashes(documents: DataFrame, length: int, total: int, bucket_bytes: int) -> tuple[np.ndarray, int]:
    """Smallest hashes whose differing stretches exceed a bucket, sorted, and the number of their strings.

    A chunk reports a hash from its share of ``bucket_bytes`` on. What chunks leave out of a hash
    thus stays below one bucket, so every hash with two buckets of text is found."""
    def run(batches):
        for held in _chunks(batches, length):
            joined = b"".join(x[3] for x in held)
            first, count, value, _ = stretches(np.frombuffer(joined, np.uint8), np.cumsum([len(x[3]) for x in held]), length)
            least, size = bucket_bytes * len(joined) / total, count + length - 1
            kinds, kind = np.unique(value, return_inverse=True)
            near = np.flatnonzero(np.bincount(kind, size, len(kinds))[kind] >= least)
            near = near[_first_of_equals([joined[a:b] for a, b in zip(first[near].tolist(), (first + size)[near].tolist())])]
            weight, strings = (np.bincount(kind[near], x[near], len(kinds)).astype(np.int64) for x in (size, count))
            found = (weight >= least) & (weight > 0)
            if found.any():
                yield {"value": kinds[found], "size": weight[found], "strings": strings[found]}

    found = map_arrow(documents, run, "value long, size long, strings long").groupBy("value") \
        .agg(F.sum("size").alias("size"), F.sum("strings").alias("strings")).where(F.col("size") >= bucket_bytes).toArrow()
    return np.sort(found["value"].to_numpy()), int(found["strings"].to_numpy().sum())


def _spread_out(documents: DataFrame, length: int, buckets: int, crowded: np.ndarray) -> DataFrame:
    """Stretches of every document, packed for each bucket, and in bucket -1 - x what is already
    known to be repeated. Stretches with ``crowded`` hashes are taken apart into single strings."""
    def run(batches):
        packer = zstandard.ZstdCompressor(level=1)

        def packed(table, joined, begins):
            """Rows for the stretches in ``table`` whose texts begin at ``begins``."""
            texts = [joined[a:b] for a, b in zip(begins.tolist(), (begins + table[3] + length - 1).tolist())]
            fresh = _first_of_equals(texts)
            bucket = table[4] % buckets
            repeated = ~fresh
            out = []

            def add(to, part, text):  # packed at once, since stretches overlap and take far more room than the texts
                out.append((to, packer.compress(part.tobytes()), packer.compress(text)))

            if repeated.any():
                add(-1 - int(table[1, 0]) % buckets, table[:, repeated], b"")
            order = np.flatnonzero(fresh)
            order = order[np.argsort(bucket[order], kind="stable")]
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(part):
                    add(int(bucket[part[0]]), table[:, part], b"".join([texts[i] for i in part.tolist()]))
            return dict(zip(("bucket", "stretches", "text"), map(list, zip(*out))))

        for held in _chunks(batches, length):
            joined = b"".join(x[3] for x in held)
            text, sizes = np.frombuffer(joined, np.uint8), np.array([len(x[3]) for x in held])
            ends = np.cumsum(sizes)
            first, count, value, twice = stretches(text, ends, length)
            owner = np.searchsorted(ends, first, "right")
            ids, rows, ats = (np.array([x[k] for x in held], np.int64)[owner] for k in range(3))
            table = np.stack([ids, rows, first - (ends - sizes)[owner] + ats, count, value, twice.astype(np.int64)])
            apart = np.isin(value, crowded)
            if not apart.all():
                yield packed(table[:, ~apart], joined, first[~apart])
            if not apart.any():
                continue
            # Equal stretches are recognised whole here too; only the first of them is taken apart.
            among = np.flatnonzero(apart)
            fresh = _first_of_equals([joined[a:b] for a, b in zip(first[among].tolist(), (first + count + length - 1)[among].tolist())])
            if not fresh.all():
                again = table[:, among[~fresh]]
                yield {"bucket": [-1 - int(again[1, 0]) % buckets], "stretches": [packer.compress(again.tobytes())], "text": [packer.compress(b"")]}
            among, hashes = among[fresh], string_hashes(text, length)
            of = np.repeat(among, count[among])
            inside = np.arange(len(of)) - np.repeat(np.cumsum(count[among]) - count[among], count[among])
            for at in range(0, len(of), STRINGS):
                part, offset = of[at:at + STRINGS], inside[at:at + STRINGS]
                single = table[:, part]
                single[2] += offset
                single[3], single[4], single[5] = 1, hashes[first[part] + offset], 0
                yield packed(single, joined, first[part] + offset)

    return map_arrow(documents, run, "bucket long, stretches binary, text binary")


def _spans(row, start, count, length):
    return {"row": row, "start": start, "end": start + count + length - 1}


def _compared(table: pa.Table, length: int) -> pa.Table:
    """Repeated spans among the stretches of one bucket."""
    reader = zstandard.ZstdDecompressor()
    parts = [np.frombuffer(reader.decompress(t), np.int64).reshape(6, -1) for t in table.column("stretches").to_pylist()]
    ids, rows, start, count, value, twice = np.concatenate(parts, axis=1)
    if table.column("bucket")[0].as_py() < 0:
        return pa.table(_spans(rows, start, count, length))
    joined = b"".join(reader.decompress(t) for t in table.column("text").to_pylist())
    ends = np.cumsum(count + length - 1)
    begins = ends - (count + length - 1)
    # Only stretches that share their hash with another, or hold it twice, can repeat anything.
    _, kind, number = np.unique(value, return_inverse=True, return_counts=True)
    near = np.flatnonzero((number[kind] > 1) | (twice > 0))
    near = near[np.lexsort((start[near], rows[near], ids[near]))]
    texts = [joined[a:b] for a, b in zip(begins[near].tolist(), ends[near].tolist())]
    fresh = _first_of_equals(texts)
    found = [_spans(rows[near[~fresh]], start[near[~fresh]], count[near[~fresh]], length)]
    left, texts = near[fresh], [t for t, f in zip(texts, fresh) if f]
    _, kind, number = np.unique(value[left], return_inverse=True, return_counts=True)
    again = (number[kind] > 1) | (twice[left] > 0)
    left, texts = left[again], [t for t, a in zip(texts, again) if a]
    if texts:
        text = np.frombuffer(b"".join(texts), np.uint8)
        del joined, texts  # the suffix array needs the room
        sizes = count[left]
        base = np.cumsum(sizes + length - 1) - (sizes + length - 1)
        starts = np.repeat(base - np.cumsum(sizes) + sizes, sizes)
        starts += np.arange(len(starts))
        starts = perhaps_repeated(text, starts, length)
        repeated = repeated_strings(text, starts, np.arange(len(starts), dtype=np.int32), length)
        if len(repeated):
            run = np.searchsorted(base, repeated, "right") - 1
            edge = np.flatnonzero(np.append(True, (np.diff(repeated) != 1) | (np.diff(run) != 0)))
            size = np.diff(np.append(edge, len(repeated)))
            of = run[edge]
            found.append(_spans(rows[left[of]], start[left[of]] + repeated[edge] - base[of], size, length))
    return pa.table({k: np.concatenate([f[k] for f in found]).astype(np.int64) for k in ("row", "start", "end")})


def dealt_stretches(documents: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(bucket, stretches, text) for (row, doc_id, text as binary), with about ``bucket_bytes`` of text a bucket."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    crowded, strings = crowded_hashes(documents, length, max(1, total), bucket_bytes)
    return _spread_out(documents, length, max(1, -(-(total + strings * length) // bucket_bytes)), crowded)


def repeated_spans(documents: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(row, start, end) of repeated bytes, which may overlap, for (row, doc_id, text as binary)."""
    return dealt_stretches(documents, length, bucket_bytes).groupBy("bucket") \
        .applyInArrow(lambda table: _compared(table, length), "row long, start long, end long")


def merged_spans(spans, size: int) -> list[tuple[int, int]]:
    """Maximal runs covered by spans."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, min(end, size)))
    return out


def _without_repeats(documents: DataFrame, length: int) -> DataFrame:
    spans = stored(repeated_spans(documents, length), "spans")
    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            kept, removed, sizes = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                text = text or b""
                runs = merged_spans([(s["start"], s["end"]) for s in found or ()], len(text))
                edges = [0, *[x for r in runs for x in r], len(text)]
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
                removed.append([{"start": a, "end": b} for a, b in runs])
                sizes.append(len(text))
            yield {"row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_bytes": sizes, "kept": kept, "removed": removed}

    return map_arrow(documents.join(by_row, "row", "left").select("row", "doc_id", "text", "spans"), run,
                     "row long, doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")


def _documents(docs: DataFrame, row: str) -> DataFrame:
    return docs.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, n_bytes, kept (binary: the bytes left) and removed (array
    of start and end of each maximal removed run).

    A null text counts as empty. Rows without doc_id come before all others; rows with equal ids
    follow each other as they are stored."""
    return _without_repeats(_documents(numbered(docs.select("doc_id", "text")), "row"), length)


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character that a cut splits goes whole.
    Rows of which a cut leaves nothing are dropped, rows without a repeat stay as they are."""
    row = fresh_name(docs, "row")
    rows = numbered(docs, row)
    cut = _without_repeats(_documents(rows, row), length).where(F.size("removed") > 0) \
        .select(F.col("row").alias(row), F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "").alias(row + "_text"))
    joined = rows.join(cut, row, "left").where(F.coalesce(F.col(row + "_text"), F.lit("x")) != "")
    return joined.withColumn("text", F.coalesce(row + "_text", "text")).select(docs.columns)
