"""Web archives: pages written as WARC records, read back, and indexed in global order.

Equal payloads are stored once; later records revisit the first. Every archive yields a run of
captures sorted by URL key and time. The runs are dealt by ranges of that order, and each range
merges its parts of all runs with a loser tree, so that the index lists the whole capture history
of every URL in order.
"""

import base64
import gzip
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import work_dir
from .frames import map_arrow, numbered, stored

ARCHIVE_BYTES = 16 << 20  # of payload in an archive, about
RANGE_CAPTURES = 200_000  # captures merged by one task, about
NO_DATE = "1970-01-01T00:00:00Z"  # every record needs a date
BREAK = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("url_key string, captured_at string, url string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, archive string, offset long")
ORDER = ("url_key", "captured_at", "archive", "offset")


def _records(pages: DataFrame) -> Column:
    """The text of each WARC record, without the blank lines that end it."""
    revisit = F.col("refers_row").isNotNull()
    head = F.concat_ws(BREAK, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                       F.concat(F.lit("Content-Length: "), F.octet_length("payload")), F.lit(""), F.lit(""))
    block = F.concat(head, F.when(revisit, "").otherwise(F.col("payload")))
    name = lambda row: F.concat(F.lit("<urn:page-row:"), row, F.lit(">"))
    page = lambda title, c: F.concat(F.lit(f"{title}: "), F.col(c))  # null, and so left out, without a page_id
    return F.concat_ws(BREAK, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
                       F.concat(F.lit("WARC-Record-ID: "), name(F.col("row"))), F.concat(F.lit("WARC-Date: "), F.col("captured_at")),
                       F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
                       F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
                       F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")), F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_row"))),
                       page("X-Page-Id", "page_id"), page("X-Refers-To-Page-Id", "refers_to"),
                       F.lit("Content-Type: application/http; msgtype=response"),
                       F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit(""), block)


def base32_digests(df: DataFrame, hexadecimal: str, out: str) -> DataFrame:
    """Add ``out``: a SHA-1 given in hexadecimal digits as the 32 letters and digits that archives use."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(hexadecimal, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return df.withColumn(out, F.translate(F.concat(*parts), digits, letters))


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write (page_id, url, html, captured_at) as gzipped WARC files below ``path``.

    A null html is an empty payload, and a page without a capture time gets the date ``NO_DATE``. Of equal payloads of at least ``least_revisit_bytes`` bytes, the one
    with the smallest page_id, and of equal ids the first stored, is the response."""
    rows = numbered(pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("captured_at", F.lit(NO_DATE)).alias("captured_at"),
                                 F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("payload")))
    small = base32_digests(rows.select("row", "page_id", F.octet_length("payload").alias("size"), F.sha1(F.col("payload").cast("binary")).alias("hex")), "hex", "digest")
    order = F.struct(F.col("page_id").isNull(), "page_id", "row")
    firsts = small.groupBy("digest").agg(F.min(order).alias("first"))
    revisit = (F.col("size") >= least_revisit_bytes) & (F.col("first.row") != F.col("row"))
    total = rows.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    parts = max(1, -(-total // ARCHIVE_BYTES))
    known = small.join(firsts, "digest").select("row", "digest", F.when(revisit, F.col("first.row")).alias("refers_row"),
                                                F.when(revisit, F.col("first.page_id")).alias("refers_to"))
    joined = rows.repartition(parts, "row").join(known.repartition(parts, "row"), "row")
    joined.select(_records(joined)).write.option("lineSep", 2 * BREAK).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """The host's labels from the last to the first, then the path: hosts of a domain sort together."""
    _, _, rest = url.rpartition("://") if "://" in url.split("?")[0] else ("", "", url)
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().removeprefix("www.").split("."))) + ")" + slash + path


def parse_archive(data: bytes):
    """(offset, header fields, block) of every record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split(BREAK)
        fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        size = int(fields["Content-Length"])
        yield at, fields, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive below ``path``, each archive's sorted by URL key and time. A stored
    payload is checked against its digest."""
    def capture(archive, at, fields, block):
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        stored = fields["WARC-Type"] == "response"
        if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record at {at} in {archive}")
        size = len(payload) if stored else int(head.rpartition(b"Content-Length: ")[2])
        number = lambda name: int(fields[name]) if name in fields else None
        url = fields.get("WARC-Target-URI", "")
        return (url_key(url), fields["WARC-Date"], url, number("X-Page-Id"), size, digest, fields["WARC-Type"],
                number("X-Refers-To-Page-Id"), archive, at)

    def run(batches):
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                found = sorted((capture(archive, *r) for r in parse_archive(gzip.decompress(content.as_py()))), key=lambda c: (c[:2], c[9]))
                for at in range(0, len(found), 10_000):
                    yield dict(zip(names, zip(*found[at:at + 10_000])))

    names = [c.split()[0] for c in INDEX.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_arrow(files, run, INDEX)


class LoserTree:
    """Merges sorted runs: every inner node keeps the loser of its match, so after the winner is taken
    only the matches on its path are played again."""

    def __init__(self, runs: list[list], key):
        self.runs, self.key, self.count = [iter(r) for r in runs], key, len(runs)
        self.heads = [self._next(k) for k in range(self.count)]
        self.losers = [-1] * max(1, self.count)
        for k in range(self.count):
            self._play(k)

    def _next(self, run: int):
        """The run's next item behind a key that sorts ended runs last."""
        for item in self.runs[run]:
            return (0, self.key(item), run), item
        return (1, (), run), None

    def _play(self, run: int) -> None:
        node = (run + self.count) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # first to come here while the tree is built: wait for the opponent
                self.losers[node] = run
                return
            if self.heads[other][0] < self.heads[run][0]:
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self):
        while self.count:
            winner = self.losers[0]
            item = self.heads[winner][1]
            if item is None:
                return
            yield item
            self.heads[winner] = self._next(winner)
            self._play(winner)


def merged_index(captures: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """``captures`` in the order of URL key and time over all partitions, with index_part and index_place,
    a capture's partition and its place there.

    The order is cut into ranges of about ``range_captures``, even within one URL, so no task merges more."""
    def run(batches):
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        keys = list(zip(*(table.column(c).to_pylist() for c in ORDER)))
        runs: dict[str, list[int]] = {}
        for at, key in enumerate(keys):
            runs.setdefault(key[2], []).append(at)
        for places in runs.values():
            places.sort(key=keys.__getitem__)  # in order but where the shuffle mixed blocks of an archive up
        merged = list(LoserTree(list(runs.values()), keys.__getitem__))
        for at in range(0, len(merged), 10_000):
            part = table.take(merged[at:at + 10_000]).combine_chunks().to_batches()[0]
            yield dict(zip(table.column_names, part.columns)) | {"index_place": np.arange(at, at + len(part))}

    parts = max(1, -(-captures.count() // range_captures))
    return map_arrow(captures.repartitionByRange(parts, *ORDER), run, INDEX + ", index_place long").withColumn("index_part", F.spark_partition_id())


def archive_pages(pages: DataFrame, path: str | None = None, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives to ``path`` (by default a new shared folder) and return their merged index."""
    path = path or work_dir(pages.sparkSession, "archives")
    write_archives(pages, path, least_revisit_bytes)
    return merged_index(stored(read_captures(pages.sparkSession, path), "captures"))
