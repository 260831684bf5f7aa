"""Language identification by unigram pieces, summed over all segmentations.

Pieces come from a fixed public vocabulary. Each language has a probability for each piece; a
word's probability in a language is the sum over every way to cut it into pieces, found by a
forward pass. The probabilities are fitted by expectation maximisation, which shares each
training word among its segmentations; Spark's tasks share out the words and sum what they find.
Forward passes run in numpy over many words at once, and a text's score is the sum over its words.
"""

import re
import sys
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .frames import map_arrow, stored
from .words import CACHE_BYTES, LARGEST_KEY, slices

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 600  # documents of each language that the probabilities are fitted to, about
ROUNDS = 4
TRAINING_LETTERS = 40  # of a word that the probabilities are fitted to; scoring takes words of any length
BLOCK_CELLS = 1 << 18  # letters times languages that are fitted at a time, about
RESCALED = 16  # letters after which probabilities are scaled up, before they get too small
LETTERS = re.compile(r"[^\W\d_]+")
LEADING_BITS = 21
BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The vocabulary as sorted hashes, so that all substrings of many words are found at once."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        known = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
        self.texts = sorted(p for p in known if p.isalpha())
        self.longest = max(map(len, self.texts))
        hashes = np.array([self.hashes(self.codes([p]), len(p))[0, 0] for p in self.texts], np.uint64)
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        self.leading = np.zeros(1 << LEADING_BITS, bool)  # which first bits the hashes of pieces have
        self.leading[hashes >> np.uint64(64 - LEADING_BITS)] = True

    @staticmethod
    def codes(words: list[str]) -> np.ndarray:
        """Code points, a row for each word, padded with 0."""
        width = max(map(len, words))
        return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)

    @staticmethod
    def hashes(codes: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the substrings of that length at every position."""
        total = np.zeros((codes.shape[0], codes.shape[1] - length + 1), np.uint64)
        for k in range(length):
            total = (total + codes[:, k:k + total.shape[1]] + np.uint64(1)) * BASE
            total ^= total >> np.uint64(29)
        return total

    def found(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length from 1: the piece at every position, or the number of pieces for none."""
        out = []
        for length in range(1, min(self.longest, codes.shape[1]) + 1):
            hashes = self.hashes(codes, length)
            maybe = np.nonzero(self.leading[hashes >> np.uint64(64 - LEADING_BITS)] & (codes[:, length - 1:] > 0))
            wanted = hashes[maybe]
            at = np.minimum(np.searchsorted(self.sorted, wanted), len(self.sorted) - 1)
            pieces = np.full(hashes.shape, len(self.texts))
            pieces[maybe] = np.where(self.sorted[at] == wanted, self.order[at], len(self.texts))
            out.append(pieces)
        return out


def forward(found: list[np.ndarray], table: np.ndarray, width: int) -> np.ndarray:
    """alpha[word, position, language]: probability of the letters before the position. The last
    row of ``table`` stands for no piece; a single unknown letter has the row before it."""
    alpha = np.zeros((len(found[0]), width + 1, table.shape[1]))
    alpha[:, 0] = 1
    for end in range(1, width + 1):
        for length in range(1, min(end, len(found)) + 1):
            alpha[:, end] += alpha[:, end - length] * table[found[length - 1][:, end - length]]
    return alpha


def log_forward(found: list[np.ndarray], table: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log_p[word, language] of words with these ``sizes``, over all segmentations. Only as many positions as the longest
    piece has letters are kept, scaled up now and then, so words may have any length."""
    reach, width = len(found), int(sizes.max())
    recent = np.zeros((reach, len(sizes), table.shape[1]))  # by position modulo reach
    recent[0] = 1
    scale, out = np.zeros((len(sizes), table.shape[1])), np.zeros((len(sizes), table.shape[1]))
    for end in range(1, width + 1):
        total = np.zeros_like(scale)
        for length in range(1, min(end, reach) + 1):
            total += recent[(end - length) % reach] * table[found[length - 1][:, end - length]]
        recent[end % reach] = total
        done = sizes == end
        if done.any():
            out[done] = np.log(total[done]) + scale[done]
        if end % RESCALED == 0:
            top = recent.max(0)
            top[top == 0] = 1
            recent /= top
            scale += np.log(top)
    return out


class LanguageModel:
    def __init__(self, model_file: str, languages: list[str]):
        self.pieces, self.languages = Pieces(model_file), languages
        size = len(self.pieces.texts)
        self.table = np.zeros((size + 2, len(languages)))
        self.table[:size] = 1 / size
        self.table[size] = 1e-7

    def _found(self, codes):
        size, found = len(self.pieces.texts), self.pieces.found(codes)
        return [np.where(f == size, size if length == 0 else size + 1, f) for length, f in enumerate(found)]

    def log_likelihoods(self, runs: list[str]) -> np.ndarray:
        """Natural logarithm of each run's probability in each language."""
        out = np.zeros((len(runs), len(self.languages)))
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        order = np.argsort(sizes, kind="stable")
        # Words of similar length together, about as many letters at a time.
        block = np.cumsum(sizes[order]) // 65536
        for part in np.split(order, np.flatnonzero(np.diff(block)) + 1):
            if len(part):
                codes = self.pieces.codes([runs[i] for i in part])
                out[part] = log_forward(self._found(codes), self.table, sizes[part])
        return out

    def uses(self, runs: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each language uses each piece in these runs, expected over all segmentations; counts[run, language]
        says how often training texts hold the run."""
        expected = np.zeros_like(self.table)
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        order = np.argsort(sizes, kind="stable")
        block = np.cumsum(sizes[order]) * len(self.languages) // BLOCK_CELLS
        for part in np.split(order, np.flatnonzero(np.diff(block)) + 1):
            if not len(part):
                continue
            codes = self.pieces.codes([runs[i] for i in part])
            width, found = codes.shape[1], self._found(codes)
            alpha = forward(found, self.table, width)
            beta = np.zeros_like(alpha)
            beta[np.arange(len(part)), sizes[part]] = 1
            for at in range(width - 1, -1, -1):
                for length in range(1, min(width - at, len(found)) + 1):
                    beta[:, at] += beta[:, at + length] * self.table[found[length - 1][:, at]]
            share = counts[part] / np.maximum(beta[:, 0], 1e-300)
            for length, pieces in enumerate(found, 1):
                uses = alpha[:, :width + 1 - length] * beta[:, length:] * self.table[pieces] * share[:, None]
                for k in range(len(self.languages)):
                    expected[:, k] += np.bincount(pieces.ravel(), uses[:, :, k].ravel(), len(expected))
        return expected

    def update(self, expected: np.ndarray) -> None:
        """Take each piece's share of all uses as its probability."""
        size = len(self.pieces.texts)
        smoothed = expected[:size] + 0.01
        self.table[:size] = smoothed / smoothed.sum(0)


def training_words(labelled: DataFrame, languages: list[str]) -> DataFrame:
    """Every word of the texts (text, lang) once, with the places in ``languages`` of those that have it and how often."""
    places = {language: k for k, language in enumerate(languages)}

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = Counter((word[:TRAINING_LETTERS], places[language])
                                for text, language in zip(part.column("text").to_pylist(), part.column("lang").to_pylist())
                                for word in LETTERS.findall(text.lower()))
                yield {"word": [w for w, _ in found], "language": [k for _, k in found], "n": list(found.values())}

    counts = map_arrow(labelled.select(F.col("text").cast("string").alias("text"), "lang"), run, "word string, language int, n long")
    return counts.groupBy("word", "language").agg(F.sum("n").alias("n")) \
        .groupBy("word").agg(F.collect_list(F.struct("language", "n")).alias("counts")) \
        .select("word", "counts.language", "counts.n")


def expected_uses(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """``model.uses`` of all ``training_words``, summed over Spark's tasks."""
    context = words.sparkSession.sparkContext
    shared = context.broadcast(model)

    def run(batches):
        model = shared.value
        total = np.zeros_like(model.table)
        for batch in batches:
            counts = np.zeros((len(batch), len(model.languages)))
            rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("language")))
            counts[rows, batch.column("language").flatten()] = batch.column("n").flatten()
            total += model.uses(batch.column("word").to_pylist(), counts)
        for k, uses in enumerate(total.T):
            pieces = np.flatnonzero(uses)
            yield {"language": np.full(len(pieces), k, np.int32), "piece": pieces.astype(np.int32), "uses": uses[pieces]}

    summed = map_arrow(words, run, "language int, piece int, uses double").groupBy("language", "piece").agg(F.sum("uses").alias("uses")).toArrow()
    shared.destroy()
    expected = np.zeros_like(model.table)  # the driver receives a number for each piece and language
    expected[summed["piece"].to_numpy(), summed["language"].to_numpy()] = summed["uses"].to_numpy()
    return expected


def train(labelled: DataFrame, model_file: str, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit to about ``per_language`` documents (text, lang) of each language, picked by a hash of
    their text. Rows with a null text or language are left out. The words stay on the executors."""
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    model = LanguageModel(model_file, languages)
    if not languages:
        return model
    rate = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))]), F.col("lang"))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rate * (1 << 20))
    tasks = labelled.sparkSession.sparkContext.defaultParallelism  # few bytes that take long: by size alone, one task would get them all
    words = stored(training_words(picked, languages).repartition(tasks), "training_words")
    for _ in range(ROUNDS):
        model.update(expected_uses(words, model))
    return model


class _Words:
    """Scores of the words met so far: a growing row for each language. Long words are scored anew each time."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.clear()

    def clear(self):
        self.at, self.held, self.scores = {}, 0, np.zeros((len(self.model.languages), 1024))

    def _add(self, new: list[str]) -> None:
        used = len(self.at)
        while used + len(new) > self.scores.shape[1]:
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)], axis=1)
        self.scores[:, used:used + len(new)] = self.model.log_likelihoods(new).T
        self.at.update(zip(new, range(used, used + len(new))))
        self.held += sum(map(sys.getsizeof, new)) + len(new) * (100 + 16 * len(self.scores))

    def score(self, texts: list[str]) -> np.ndarray:
        """Log-likelihoods of each text in every language, and its number of letters."""
        if self.held > CACHE_BYTES:
            self.clear()
        words = [LETTERS.findall(t.lower()) for t in texts]
        new = set().union(*words).difference(self.at)
        long = [w for w in new if sys.getsizeof(w) > LARGEST_KEY]
        self._add(list(new.difference(long)))
        rare = dict(zip(long, self.model.log_likelihoods(long))) if long else {}
        out = np.zeros((len(texts), len(self.scores) + 1))
        for k, ws in enumerate(words):
            at = np.fromiter((self.at[w] for w in ws if w not in rare) if rare else map(self.at.__getitem__, ws), np.int64)
            out[k, :-1] = [row[at].sum() for row in self.scores]
            out[k, -1] = sum(map(len, ws))
            if rare:
                out[k, :-1] += sum((rare[w] for w in ws if w in rare), np.zeros(len(self.scores)))
        return out


def predict(docs: DataFrame, model: LanguageModel, keep=("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with lang_pred, score, the language's probability given the text when all
    are equally likely before, and per_letter, the logarithm of the text's probability in that language for each letter.

    A null text, one without a letter, or a model without languages gives "und" and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary times the languages

    def run(batches):
        words = _Words(shared.value)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch):
                best, score, per_letter = np.full(len(part), len(names) - 1), np.zeros(len(part)), np.zeros(len(part))
                if len(names) > 1:
                    scored = words.score([t or "" for t in part.column("_text_").to_pylist()])
                    logs, letters = scored[:, :-1], scored[:, -1]
                    known = letters > 0
                    best = np.where(known, logs.argmax(1), best)
                    score = np.where(known, 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1), 0)
                    per_letter = np.where(known, logs.max(1) / np.maximum(letters, 1), 0)
                yield {c: part.column(c) for c in keep} | {"lang_pred": names[best], "score": score, "per_letter": per_letter}

    rows = docs.select(*keep, F.col("text").cast("string").alias("_text_"))
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("per_letter", DoubleType())]
    return map_arrow(rows, run, StructType([*rows.schema.fields[:-1], *added]))


def least_familiar(labelled: DataFrame, model: LanguageModel, share: float = 0.001, margin: float = 0.5) -> float:
    """A limit for ``per_letter`` below which a text is in no language that the model knows: what all but a ``share`` of the documents
    (text, lang) reach, less a ``margin``."""
    known = predict(labelled.where("text is not null and lang is not null"), model, ()).where(F.col("lang_pred") != UNKNOWN)
    found = known.agg(F.percentile_approx("per_letter", share, 10_000)).first()[0]
    return float("-inf") if found is None else found - margin
