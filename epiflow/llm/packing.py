"""Packing tokenized documents into sequences of bounded length, in as few as can be certified.

Each partition packs its pieces best-fit decreasing. Dual-feasible functions of the lengths
give a number of sequences that no packing of that partition can undercut; a partition that
meets it is done. The others exchange their documents by a new deal over fewer partitions and
pack again, for as long as that saves sequences.
"""

import json
import re
import unicodedata
from array import array
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from .frames import map_arrow, stored, with_row_id
from .words import WordCache, slices

ITEMS_PER_PARTITION = 50_000

# Unicode white space, which separates words; str.split() also splits at the four separators below.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NOT_WHITE = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordBpe:
    """Ids of the tokenizers library for a lower-casing BPE file whose words end in a marker.

    A word's merges are run by tiktoken on its bytes, with a space, which no word holds, as the
    end marker. Merged tokens are numbered in the order of their merges, so ids are the ranks."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        end = spec["model"]["end_of_word_suffix"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
        self.special = special = {t["content"] for t in spec["added_tokens"]}
        self.library = Tokenizer.from_file(tokenizer_file)
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix(end)
                ranks[bytes(byte[c] for c in word) + b" " * (word != token)] = i
        self.core = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe
        self.split = regex.compile(next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"])
        self.words = WordCache(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        if not word.isascii():
            word = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        else:
            word = word.lower()
        parts = [word] if word.isalpha() else self.split.findall(word)
        piece = self.core.encode_single_piece
        return b"".join([array("i", piece(p.encode() + b" ")).tobytes() for p in parts])

    def encode(self, text: str) -> bytes:
        """The text's ids as int32 bytes. A text that spells out a special token goes to the
        library, which finds those before it looks for words."""
        if "<|" in text and any(t in text for t in self.special):
            return array("i", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if any(c in text for c in NOT_WHITE):
            words = re.findall(f"[^{WHITE_SPACE}]+", text)
        else:
            words = text.split()
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(1)
def word_bpe(tokenizer_file: str) -> WordBpe:
    """The worker's tokenizer: later tasks find the words that earlier ones encoded."""
    return WordBpe(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token sequences to pack: row, doc_id, piece, start, length and ids (binary: little-endian
    32-bit numbers, as numpy reads them).

    A document is its ids and ``end_id``; a null text counts as empty. Only documents longer than
    ``capacity`` are cut, into pieces of that length and a last one that may be shorter.
    ``tokenizer_file`` is read on every executor."""
    end = np.int32(end_id).tobytes()

    def run(batches):
        tokenizer = word_bpe(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                pieces = []
                for at, text in enumerate(part.column("text").to_pylist()):
                    ids = tokenizer.encode(text or "") + end
                    pieces += [(at, k, ids[s:s + 4 * capacity]) for k, s in enumerate(range(0, len(ids), 4 * capacity))]
                taken = part.take(pa.array([p[0] for p in pieces], pa.int64()))
                number = np.array([p[1] for p in pieces], np.int32)
                yield {"row": taken.column("row"), "doc_id": taken.column("doc_id"), "piece": number,
                       "start": number.astype(np.int64) * capacity, "length": [len(p[2]) // 4 for p in pieces], "ids": [p[2] for p in pieces]}

    rows = with_row_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    return map_arrow(rows.select("row", "doc_id", "text"), run,
                     "row long, doc_id long, piece int, start long, length long, ids binary")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound: a dual-feasible function maps lengths so that whatever fits into one
    sequence still sums to at most one. Two families of such functions are tried."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    for least in range(1, capacity // 2 + 1):  # longer than capacity - least fills one; shorter than least counts nothing
        value = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, -(-int(counts @ value) // capacity))
    for k in range(1, 101):  # lengths rounded down to multiples of 1/k, with exact multiples of 1/(k+1) kept
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Each item's sequence and offset, and the number of sequences: longest items first, each
    into the fullest sequence that still has room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some sequence has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        sequence[item], offset[item] = chosen, capacity - room
        if room > need:
            open_by_room[room - need].append(chosen)
            rooms |= 1 << room - need
    return sequence, offset, count


def _packed(items: DataFrame, partitions: int, number: int, capacity: int) -> DataFrame:
    """Deal items over partitions by hash and pack each."""
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset, count = best_fit_decreasing(lengths, capacity)
        first = table.column("part")[0].as_py() << 32 | number << 56
        columns = {"row": table.column("row"), "piece": table.column("piece"), "length": table.column("length"),
                   "sequence_id": sequence + first, "offset": offset, "part": table.column("part"),
                   "used": np.full(len(lengths), count), "bound": np.full(len(lengths), fewest_sequences(lengths, capacity))}
        return pa.table(columns)

    dealt = items.select("row", "piece", "length",
                         F.pmod(F.xxhash64("row", "piece", F.lit(number)), F.lit(partitions)).alias("part"))
    return stored(dealt.groupBy("part").applyInArrow(
        run, "row long, piece int, length long, sequence_id long, offset long, part long, used long, bound long"), "packed")


def _sequences(packed: DataFrame) -> int:
    return packed.select("part", "used").distinct().agg(F.coalesce(F.sum("used"), F.lit(0))).first()[0]


def assign_sequences(pieces: DataFrame, capacity: int = 2048, items_per_partition: int = ITEMS_PER_PARTITION) -> DataFrame:
    """(row, piece, sequence_id, offset) for pieces (row, piece, length) of 1 to ``capacity`` tokens.

    Offsets run without gaps from 0 in every sequence. Partitions that use more sequences than
    their bound exchange documents, in half as many partitions each time, for as long as this saves any."""
    pieces = pieces.select("row", "piece", "length")
    partitions = max(1, round(pieces.count() / items_per_partition))
    current, done = _packed(pieces, partitions, 0, capacity), []
    for number in count(1):
        done.append(current.where("used = bound"))
        open_ = current.where("used > bound")
        parts = open_.select("part").distinct().count()
        if parts < 2:
            break
        again = _packed(open_, max(1, parts // 2), number, capacity)
        if _sequences(again) >= _sequences(open_):
            break
        current = again
    result = open_
    for part in done:
        result = result.unionByName(part)
    return result.select("row", "piece", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Packed sequences: sequence_id, n_tokens, doc_ids and ids (binary), for training."""
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    return pieces.join(assign_sequences(pieces, capacity), ["row", "piece"]).groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")) \
        .select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"), F.aggregate("parts.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"))
