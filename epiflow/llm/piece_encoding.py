"""Encoding with a SentencePiece model of the merge (BPE) type, and decoding back.

The encoder never queues merges. It walks over a word with the longest vocabulary pieces that
an Aho-Corasick automaton finds at each position, and accepts a piece after another only if
merging their joined text anew yields exactly these two. Where no piece fits it steps back,
and a field of flags keeps the positions from which no encoding goes on. A word's encoding is
unique, so the result equals that of merging pair by pair.
"""

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from .frames import map_arrow, with_row_id
from .words import WordCache, id_lists, slices

SPACE = "▁"  # how the vocabulary writes a space


class PieceEncoder:
    def __init__(self, model_file: str):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
                   for i in range(size)]
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.characters = {p for p in self.ids if len(p) == 1}
        self.scores = [model.get_score(i) for i in range(size)]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.lengths = list(map(len, self.pieces))
        self.shorter = WordCache(lambda i: next(
            (self.ids[p] for p in (self.pieces[i][:n] for n in range(self.lengths[i] - 1, 0, -1)) if p in self.ids), -1))
        self.fits = WordCache(self._fits)
        self.words = WordCache(lambda word: array("i", self.encode_word(SPACE + word)).tobytes())

    def merged(self, text: str) -> list[str]:
        """Merge neighbours of a short text, the best-scored and then leftmost first."""
        ids, scores, parts = self.ids, self.scores, list(text)
        while True:
            best, where = None, -1
            for k in range(len(parts) - 1):
                i = ids.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or scores[i] > best):
                    best, where = scores[i], k
            if best is None:
                return parts
            parts[where:where + 2] = [parts[where] + parts[where + 1]]

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether the second piece may follow the first; -1 stands for a word's start."""
        parts = [self.pieces[i] for i in pair if i >= 0]
        return self.merged("".join(parts)) == parts

    def encode_known(self, word: str) -> list[int]:
        """Ids of a word all of whose characters are pieces."""
        if not word:
            return []
        size, fits, lengths, shorter = len(word), self.fits, self.lengths, self.shorter
        longest = [-1] * size
        for end, i in self.automaton.iter(word):
            longest[end + 1 - lengths[i]] = i  # of those that start there, the last found is the longest
        at, last, i = 0, -1, longest[0]
        chosen: list[int] = []
        failed = None
        while True:
            after = at + lengths[i]
            if (failed is None or not failed[after]) and fits[last, i]:
                chosen.append(i)
                if after == size:
                    return chosen
                at, last, i = after, i, longest[after]
                continue
            i = shorter[i]
            while i < 0:
                if not chosen:
                    raise ValueError(f"the vocabulary has no encoding for {word!r}")
                failed = failed or bytearray(size + 1)
                failed[at] = 1
                i = chosen.pop()
                at -= lengths[i]
                last, i = chosen[-1] if chosen else -1, shorter[i]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word; a character outside the vocabulary becomes its UTF-8 bytes."""
        if self.characters.issuperset(word):
            return self.encode_known(word)
        out, start = [], 0
        for at, char in enumerate(word):
            if char not in self.characters:
                out += self.encode_known(word[start:at])
                out += [self.bytes[b] for b in char.encode()]
                start = at + 1
        return out + self.encode_known(word[start:])

    def encode(self, text: str) -> bytes:
        """The text's ids as int32 bytes. No piece has a space after another character, so words
        are encoded apart, each with the spaces before it."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:
            words = [w[1:].replace(" ", SPACE) for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(1)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder: later tasks find the words that earlier ones encoded."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, ids (array of int) and decoded, the text that the
    model's library makes of these ids. A null text counts as empty and has no ids.

    ``model_file`` is read on every executor."""
    def run(batches):
        encoder = piece_encoder(model_file)
        for batch in batches:
            for part in slices(batch):
                encoded = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                offsets, values = id_lists(encoded)
                decoded = [encoder.library.decode(np.frombuffer(e, np.int32).tolist()) if e else "" for e in encoded]
                yield {"row": part.column("row"), "doc_id": part.column("doc_id"), "decoded": decoded,
                       "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))}

    return map_arrow(with_row_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
                     .select("row", "doc_id", "text"), run, "row long, doc_id long, ids array<int>, decoded string")
