"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

A tokenizer's tokens and the bytes of the text form a sparse incidence matrix. The product of one
tokenizer's matrix with the other's transpose holds, for every pair of tokens, the number of bytes
they share, so its entries are the links. Where tokens of both end together the text falls into
groups; the product of the tokens' incidence with the groups links all tokens of a group.

Matrices are kept by rows and multiplied row by row. Many short texts are taken as one long text:
both tokenizers end a token where a text ends, so no link crosses texts.
"""

import hashlib
import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from .frames import map_arrow, most_frequent, stored, with_row_id

SLICE_BYTES = 1 << 20  # text looked at together, about
COMMON_PAIRS = 1 << 20  # pairs of tokens whose counts every worker holds
LONG_TEXT = 1 << 20
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # how byte-level vocabularies cut words
WORD_GAP = re.compile(r"(?<=[!-~]) (?=[!-~])")  # no token of either kind reaches across such a space from the left


@dataclass
class SparseMatrix:
    """Row i has ``values[starts[i]:starts[i + 1]]`` in the columns ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def row_of_entry(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> "SparseMatrix":
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return SparseMatrix(starts, self.row_of_entry[order], self.values[order], len(self.starts) - 1)

    def times(self, other: "SparseMatrix") -> "SparseMatrix":
        """Every entry of a row picks a row of ``other``; the rows picked are added up."""
        sizes = np.diff(other.starts)[self.columns]
        picked = np.repeat(other.starts[self.columns] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        cell = np.repeat(self.row_of_entry, sizes) * other.width + other.columns[picked]
        value = np.repeat(self.values, sizes) * other.values[picked]
        if (cell[1:] < cell[:-1]).any():
            order = np.argsort(cell, kind="stable")
            cell, value = cell[order], value[order]
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[:len(cell)])
        rows, columns = np.divmod(cell[first], max(1, other.width))
        starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(self.starts) - 1))])
        return SparseMatrix(starts, columns, np.add.reduceat(value, first) if len(first) else value, other.width)


def byte_incidence(sizes: np.ndarray) -> SparseMatrix:
    """Tokens of these sizes, one after the other, and the bytes they cover."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return SparseMatrix(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int32), int(starts[-1]))


def group_incidence(groups: np.ndarray, count: int) -> SparseMatrix:
    """Tokens and the one group that each is in."""
    return SparseMatrix(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int32), count)


def groups_of(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token: text between neighbouring places where tokens of both end."""
    ends = [np.cumsum(s) for s in (a_sizes, b_sizes)]
    out = []
    for own, other in (ends, ends[::-1]):
        at = np.zeros(int(own[-1]) + 1 if len(own) else 1, bool)
        at[other] = True
        out.append(np.concatenate([[0], np.cumsum(at[own])[:-1]])[:len(own)])
    return out[0], out[1]


def overlap_links(a_sizes: np.ndarray, b_sizes: np.ndarray, block: int = SLICE_BYTES):
    """(a, b, shared bytes) of all pairs of tokens that overlap, in order. Long texts are multiplied in blocks of about ``block``
    bytes that end where a group does."""
    a_group, b_group = groups_of(a_sizes, b_sizes)
    last = np.flatnonzero(np.append(a_group[1:] != a_group[:-1], True)[:len(a_group)])  # each group's last token
    ends = np.cumsum(a_sizes)[last]
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(block, int(ends[-1]), block)), len(ends) - 1)) if len(ends) else []
    found, a_from, b_from = [], 0, 0
    for cut in cuts:
        a_to, b_to = int(last[cut]) + 1, int(np.searchsorted(b_group, cut, "right"))
        links = byte_incidence(a_sizes[a_from:a_to]).times(byte_incidence(b_sizes[b_from:b_to]).transposed())
        found.append((links.row_of_entry + a_from, links.columns + b_from, links.values))
        a_from, b_from = a_to, b_to
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def group_links(a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a, b) of all pairs of tokens in the same group."""
    count = int(a_group[-1]) + 1 if len(a_group) else 0
    links = group_incidence(a_group, count).times(group_incidence(b_group, count).transposed())
    return links.row_of_entry, links.columns


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it can be printed, else the next free
    one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B), with the bytes of every token."""

    def __init__(self, byte_file: str, piece_file: str):
        letters = _byte_letters()
        with open(byte_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        a_bytes = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}  # ids rise in the order of merging
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=SPLIT, mergeable_ranks=a_bytes, special_tokens={})
        self.piecewise = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.piecewise.id_to_piece(i) for i in range(self.piecewise.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.piecewise.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(a_bytes.values()) + 1, np.int64)
        self.a_sizes[list(a_bytes.values())] = [len(b) for b in a_bytes]
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        if len(self.a_sizes) * len(self.b_sizes) > 1 << 32:
            raise ValueError("pairs of these vocabularies don't fit 32 bits")
        self.by_words = not any("▁" in p.lstrip("▁") for p in pieces)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Both tokenizers' ids for a space and the text; None where the tokens don't spell just that. Very long texts are
        encoded in parts, which changes no token."""
        none = np.zeros(0, np.int64)
        parts = []
        for text in texts:
            at, cuts = 0, [0]
            while self.by_words and len(text) - at > LONG_TEXT and (gap := WORD_GAP.search(text, at + LONG_TEXT)):
                at = gap.end()
                cuts.append(at)
            parts.append([text[a:b - 1 if b else None] for a, b in zip(cuts, [*cuts[1:], None])] if len(cuts) > 1 else [text])
        flat = [p for ps in parts for p in ps]
        pieces = iter(self.piecewise.encode(flat, num_threads=1))
        out: list[tuple[np.ndarray, np.ndarray] | None] = []
        for text, ps in zip(texts, parts):
            b = [next(pieces) for _ in ps]
            spelt = all(b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + p.encode() for ids, p in zip(b, ps))
            if not text or not spelt:
                out.append(None)
                continue
            a = [self.bytewise.encode_to_numpy(" " + p, disallowed_special=()) for p in ps]
            out.append((np.concatenate([none, *a]).astype(np.int64), np.concatenate([none, *(np.array(x, np.int64) for x in b)])))
        return out


def piece_count(piece_file: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()


def _digits(count: int) -> np.ndarray:
    """Row i: the decimal digits of i, a free place for a separator, and zeros."""
    width = len(str(count)) + 1
    return np.array([str(i).encode() for i in range(count)], f"S{width}").view(np.uint8).reshape(count, width)


def group_texts(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, digits: np.ndarray):
    """All groups written as ``a1,a2|b1;a3|b2,b3;`` and where in that text each group ends."""
    count = int(a_group[-1]) + 1 if len(a_group) else 0
    a_number, b_number = np.bincount(a_group, minlength=count), np.bincount(b_group, minlength=count)
    written = np.zeros((len(a) + len(b), digits.shape[1]), np.uint8)
    separator = np.full(len(written), ord(","), np.uint8)
    last_b = np.cumsum(a_number + b_number) - 1
    separator[last_b - b_number], separator[last_b] = ord("|"), ord(";")
    written[np.arange(len(a)) + (np.cumsum(b_number) - b_number)[a_group]] = digits[a]
    written[np.arange(len(b)) + np.cumsum(a_number)[b_group]] = digits[b]
    used = (written != 0).sum(1)
    written[np.arange(len(written)), used] = separator
    return written[written != 0].tobytes(), np.cumsum(used + 1)[last_b] if count else np.zeros(0, np.int64)


def _text_slices(batch):
    """Parts of a batch with about SLICE_BYTES of text, or one longer text."""
    sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for at, end in zip(edges, edges[1:]):
        if end > at:
            yield batch.slice(at, end - at)


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per row of ``docs``, stored: row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and pairs, which holds the ids of the
    tokens of every link as ``a * (number of pieces) + b`` in 4 bytes each.

    Null and empty texts, and those that a tokenizer alters, have no tokens and an empty digest."""
    def run(batches):
        pair = TokenizerPair(byte_file, piece_file)
        digits = _digits(max(len(pair.a_sizes), len(pair.b_sizes)))
        for batch in batches:
            for part in _text_slices(batch):
                encoded = pair.encode(part.column("text").to_pylist())
                own = np.array([e is not None for e in encoded])
                tokens = [e for e in encoded if e is not None]
                out = {c: np.zeros(len(part), np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
                out |= {"row": part.column("row"), "doc_id": part.column("doc_id"), "groups_sha256": [""] * len(part), "pairs": [b""] * len(part)}
                if tokens:
                    a, b = (np.concatenate([t[k] for t in tokens]) for k in (0, 1))
                    a_group, b_group = groups_of(pair.a_sizes[a], pair.b_sizes[b])
                    text, group_ends = group_texts(a, b, a_group, b_group, digits)
                    link_a, link_b, _ = overlap_links(pair.a_sizes[a], pair.b_sizes[b])
                    ids = (a[link_a] * len(pair.b_sizes) + b[link_b]).astype(np.uint32)
                    out["n_a"][own], out["n_b"][own] = ([len(t[k]) for t in tokens] for k in (0, 1))
                    a_end = np.cumsum(out["n_a"][own])
                    groups, links = a_group[a_end - 1] + 1, np.searchsorted(link_a, a_end)
                    out["n_groups"][own], out["n_links"][own] = np.diff(groups, prepend=0), np.diff(links, prepend=0)
                    place, text_from, link_from = np.flatnonzero(own).tolist(), 0, 0
                    for k, text_to, link_to in zip(place, group_ends[groups - 1].tolist(), links.tolist()):
                        out["groups_sha256"][k] = hashlib.sha256(text[text_from:text_to - 1]).hexdigest()
                        out["pairs"][k] = ids[link_from:link_to].tobytes()
                        text_from, link_from = text_to, link_to
                yield out

    rows = with_row_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    return stored(map_arrow(rows.select("row", "doc_id", "text"), run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                            "groups_sha256 string, pairs binary"), "aligned")


def count_pairs(aligned: DataFrame, pieces: int) -> DataFrame:
    """(pair, n, best), stored: how many links hold each pair of ids, and whether none with the same piece is more frequent."""
    def run(batches):
        held, size = [], 0

        def merged():
            pairs, counts = (np.concatenate(x) for x in zip(*held))
            pairs, place = np.unique(pairs, return_inverse=True)
            return pairs, np.bincount(place, counts, len(pairs)).astype(np.int64)

        for batch in batches:
            for at in range(0, len(batch), 256):
                ids = np.frombuffer(b"".join(batch.column("pairs").slice(at, 256).to_pylist()), np.uint32)
                held.append(np.unique(ids, return_counts=True))
                size += len(held[-1][0])
                if size > 2_000_000:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > 1_000_000:
                        yield {"pair": held[0][0].astype(np.int64), "n": held[0][1]}
                        held, size = [], 0
        if held:
            pairs, counts = merged()
            yield {"pair": pairs.astype(np.int64), "n": counts}

    counts = stored(map_arrow(aligned.select("pairs"), run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    piece = (F.col("pair") % pieces).alias("piece")
    most = counts.groupBy(piece).agg(F.max("n").alias("most"))  # a row for each piece of the vocabulary at most
    return counts.withColumn("piece", piece).join(F.broadcast(most), "piece").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def frequent_pairs(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, at most ``limit``, in order, with their counts and whether they are best."""
    table = most_frequent(counts, limit).toArrow().sort_by("pair")
    return tuple(table[c].to_numpy() for c in ("pair", "n", "best"))


def link_counts(aligned: DataFrame, pieces: int, common: int = COMMON_PAIRS) -> DataFrame:
    """For every row of ``align``: row, count_sum, the corpus-wide counts of its links' pairs added up, and n_best, its links whose piece
    is linked to no other token more often.

    Counts of the most frequent pairs, a fixed number, go to every worker; all others are looked up by a join."""
    counts = stored(count_pairs(aligned, pieces), "pair-ranks")
    shared = aligned.sparkSession.sparkContext.broadcast(frequent_pairs(counts, common))

    def run(batches):
        pairs, n, best = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part.column("pairs").to_pylist()
                sizes = np.array([len(t) // 4 for t in texts])
                ids, place = np.unique(np.frombuffer(b"".join(texts), np.uint32), return_inverse=True)
                ids = ids.astype(np.int64)
                found = np.minimum(np.searchsorted(pairs, ids), len(pairs) - 1) if len(pairs) else np.zeros(len(ids), np.int64)
                known = pairs[found] == ids if len(pairs) else np.zeros(len(ids), bool)
                count, is_best = (np.where(known, x[found], 0) if len(pairs) else np.zeros(len(ids)) for x in (n, best))
                owner, row = np.repeat(np.arange(len(part)), sizes), part.column("row").to_numpy()
                rare = np.flatnonzero(~known[place])
                ends = np.cumsum(sizes)
                total = lambda x: np.diff(np.append(0, np.cumsum(x[place]))[ends], prepend=0).astype(np.int64)
                yield {"row": np.concatenate([row, row[owner[rare]]]), "pair": np.concatenate([-1 - row, ids[place[rare]]]),
                       "count_sum": np.append(total(count), np.zeros(len(rare), np.int64)),
                       "n_best": np.append(total(is_best), np.zeros(len(rare), np.int64))}

    # A text's own row has a negative number in place of a pair, which spreads these rows over the join.
    parts = map_arrow(aligned.select("row", "pairs"), run, "row long, pair long, count_sum long, n_best long")
    return parts.join(counts, "pair", "left").groupBy("row").agg(
        F.sum(F.col("count_sum") + F.coalesce("n", F.lit(0))).alias("count_sum"),
        F.sum(F.col("n_best") + F.coalesce(F.col("best").cast("long"), F.lit(0))).alias("n_best"))
