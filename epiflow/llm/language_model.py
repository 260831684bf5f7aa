"""Scoring texts with a log-bilinear neural language model.

A token is a lower-cased word or the end of a text. The most frequent words are outputs of the
model by themselves; all others share classes by their endings, and within its class a word has
the probability of its smoothed count. Two things predict an output: the token before it, and the
kind of text that the tokens before that one speak for. Each has a learned vector whose product
with the output's vector is its say; the two are added.

Training is noise-contrastive: the model learns to tell the corpus's neighbours from pairs whose
second token is drawn by frequency. The kinds of text are learned from which tokens occur near each
other. The counts of all pairs in the corpus are gathered by Spark; they fill tables of fixed size, so
every step sees the whole corpus as matrix products. Scores are
normalised over all outputs, so probabilities sum to one.

Word counts are a table that grows with the corpus. The most frequent words, ``HEAD`` at most, go
to every worker; the rest of a text's words are looked up by a join.
"""

import struct
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

from .frames import map_arrow, most_frequent, stored, with_row_id
from .words import WordCache, slices

OUTPUTS = 1024
CLASSES = 256  # outputs for words by their endings; the others are single words and the end
HEAD = 200_000
WIDTH = 48
NOISE = 16  # noise tokens for every token of the corpus
STEPS = 120
SMOOTHING = 0.1
KINDS = 16  # of text
MEMORY = 8  # tokens that speak for the kind of text
WEIGHT = 0.7  # of either context, as both partly say the same
END = b""
OUTPUT_BYTES = [struct.pack("h", output) for output in range(OUTPUTS)]
STRETCH = 4096  # tokens whose kinds are found at once, so that the sums stay in a processor's cache


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def word_class(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word[-3:]) % CLASSES


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def count_words(documents: DataFrame) -> DataFrame:
    """(key, class, n) of every distinct token of ``text`` (binary)."""
    def run(batches):
        counts: Counter = Counter()

        def rows():
            words = list(counts)
            return {"key": [word_key(w) for w in words], "class": [word_class(w) for w in words], "n": list(counts.values())}

        for batch in batches:
            for part in slices(batch):
                for text in part.column("text").to_pylist():
                    counts.update(_tokens(text))
                if len(counts) > 500_000:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    return map_arrow(documents.select("text"), run, "key long, class int, n long") \
        .groupBy("key").agg(F.max("class").alias("class"), F.sum("n").alias("n"))


class Vocabulary:
    """What every worker knows of the words: the frequent ones' counts and outputs."""

    def __init__(self, head: list[tuple[int, int, int]]):
        """``head``: (key, class, n), most frequent first."""
        self.counts = {key: n for key, _, n in head}
        single = [word_key(END), *[key for key, _, _ in head if key != word_key(END)]][:OUTPUTS - CLASSES]
        self.outputs = {key: CLASSES + i for i, key in enumerate(single)}

    def describe(self, word: bytes) -> bytes:
        """A word's output, key, and count or -1 if it isn't among the frequent ones, as three numbers of 64 bits."""
        key = word_key(word)
        output = self.outputs.get(key)
        return struct.pack("qqq", word_class(word) if output is None else output, key, self.counts.get(key, -1))

    def output(self, word: bytes) -> bytes:
        """A word's output as a number of 16 bits."""
        output = self.outputs.get(word_key(word))
        return OUTPUT_BYTES[word_class(word) if output is None else output]


def fit_kinds(counts: np.ndarray, kinds: int = KINDS, rounds: int = 200) -> np.ndarray:
    """say[output, kind]: how much an output speaks for each kind of text, as logarithms, from counts[context, output] of the outputs
    found together with each context. The kinds are the parts of a mixture, within which contexts and outputs are independent, that
    explains the counts best."""
    contexts, outputs = counts.shape
    total = counts.sum()
    if not total:
        return np.zeros((outputs, kinds))
    rng = np.random.default_rng(0)
    common = (counts.sum(0)[:, None] + 0.1) / (total + 0.1 * outputs)
    parts = common * rng.uniform(0.5, 1.5, (outputs, kinds))
    parts /= parts.sum(0)
    share = np.outer(counts.sum(1) / total, np.full(kinds, 1 / kinds))  # of every context and kind in all counts
    for _ in range(rounds):
        ratio = counts / np.maximum(share @ parts.T, 1e-300)
        share, parts = share * (ratio @ parts) / total, parts * (ratio.T @ share) + 5 * common
        parts /= parts.sum(0)
    return np.log(parts)


def kinds_before(outputs: np.ndarray, begins: np.ndarray, say: np.ndarray) -> np.ndarray:
    """For every token the kind of text that the last MEMORY tokens before it speak for, within its own text."""
    total = len(outputs)
    first = np.maximum(np.repeat(begins, np.diff(np.append(begins, total))), np.arange(total) - MEMORY)
    kinds = np.empty(total, np.int64)
    for at in range(0, total, STRETCH):
        start, end = max(0, at - MEMORY), min(at + STRETCH, total)
        sums = np.zeros((end - start + 1, say.shape[1]), say.dtype)
        np.cumsum(say.take(outputs[start:end], axis=0), axis=0, out=sums[1:])
        kinds[at:end] = (sums[at - start:end - start] - sums.take(first[at:end] - start, axis=0)).argmax(1)
    return kinds


def _text_tokens(texts, words, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """What ``words`` gives for the tokens of all texts one after the other, as numbers of that kind, and each text's number of tokens."""
    tokens = [_tokens(t) for t in texts]
    found = b"".join(b"".join(map(words.__getitem__, t)) for t in tokens)
    return np.frombuffer(found, kind), np.fromiter(map(len, tokens), np.int64, len(tokens))


def _before(outputs: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The output before each token; the end precedes a text."""
    before = np.roll(outputs, 1)
    before[begins] = CLASSES
    return before


def encode_outputs(documents: DataFrame, vocabulary) -> DataFrame:
    """The outputs of every text's tokens, as numbers of 16 bits."""
    def run(batches):
        words = WordCache(vocabulary.value.output)
        for batch in batches:
            for part in slices(batch):
                yield {"outputs": [b"".join(map(words.__getitem__, _tokens(t))) for t in part.column("text").to_pylist()]}

    return map_arrow(documents.select("text"), run, "outputs binary")


def _count_cells(encoded: DataFrame, cells, size: int) -> np.ndarray:
    """How often each number below ``size`` is among those that ``cells(outputs, begins)`` gives, over all texts."""
    def run(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, 1024):
                texts = part.column("outputs").to_pylist()
                sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // 2
                for found in cells(np.frombuffer(b"".join(texts), np.int16).astype(np.int64), np.cumsum(sizes) - sizes):
                    counts += np.bincount(found, minlength=size)
        found = np.flatnonzero(counts)
        for at in range(0, len(found), 65536):
            yield {"cell": found[at:at + 65536], "n": counts[found[at:at + 65536]]}

    summed = map_arrow(encoded, run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size)  # no more cells than these reach the driver
    table[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return table


def count_near(encoded: DataFrame) -> np.ndarray:
    """counts[output, output] of all pairs of tokens at most MEMORY apart in a text, in either order."""
    def cells(outputs, begins):
        place = np.arange(len(outputs)) - np.repeat(begins, np.diff(np.append(begins, len(outputs))))
        for apart in range(1, MEMORY + 1):
            later = np.flatnonzero(place >= apart)
            yield outputs[later - apart] * OUTPUTS + outputs[later]

    pairs = _count_cells(encoded, cells, OUTPUTS * OUTPUTS).reshape(OUTPUTS, OUTPUTS)
    return pairs + pairs.T


def count_contexts(encoded: DataFrame, say: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """counts[before, output] of neighbours and counts[kind, output], over all texts."""
    def cells(outputs, begins):
        for context in (_before(outputs, begins), OUTPUTS + kinds_before(outputs, begins, say)):
            yield context * OUTPUTS + outputs

    table = _count_cells(encoded, cells, (OUTPUTS + KINDS) * OUTPUTS).reshape(-1, OUTPUTS)
    return table[:OUTPUTS], table[OUTPUTS:]


def _normalised(scores: np.ndarray) -> np.ndarray:
    top = scores.max(1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))


def train_vectors(pairs: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Natural logarithm of P(output | context) of the model fitted to counts[context, output] by noise-contrastive estimation.

    The expected gradient over all pairs and all noise is computed exactly in each step."""
    rng = np.random.default_rng(0)
    contexts, outputs = pairs.shape
    total = max(pairs.sum(), 1)
    noise = (pairs.sum(0) + 1) / (total + outputs)
    log_noise = np.log(NOISE * noise).astype(np.float32)
    real = (pairs / total).astype(np.float32)
    drawn = (NOISE * np.outer(pairs.sum(1) / total, noise)).astype(np.float32)
    values = [rng.normal(0, 0.1, (contexts, WIDTH)).astype(np.float32), rng.normal(0, 0.1, (outputs, WIDTH)).astype(np.float32),
              np.log(noise).astype(np.float32)]
    first = [np.zeros_like(v) for v in values]
    second = [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        before, after, bias = values
        is_real = 1 / (1 + np.exp(np.minimum(log_noise - bias - before @ after.T, 80)))
        slope = drawn * is_real - real * (1 - is_real)
        gradients = [slope @ after, slope.T @ before, slope.sum(0)]
        rate = 0.05 * (1 - step / (steps + 1)) + 0.001
        for v, g, m, s in zip(values, gradients, first, second):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return _normalised((values[0] @ values[1].T + values[2]).astype(np.float64))


def joined_contexts(neighbours: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables by (before, output), (kind, output) and (before, kind) from counts. The first two added, less the third, are the natural
    logarithm of P(output | before, kind)."""
    frequency = np.log((neighbours.sum(0) + 1) / (neighbours.sum() + neighbours.shape[1]))
    by_token = WEIGHT * train_vectors(neighbours) + (1 - 2 * WEIGHT) * frequency
    by_kind = WEIGHT * train_vectors(kinds)
    top = [t.max(1, keepdims=True) for t in (by_token, by_kind)]
    return by_token, by_kind, np.log(np.exp(by_token - top[0]) @ np.exp(by_kind - top[1]).T) + top[0] + top[1].T


class LanguageModel:
    """A trained model: word counts stay in Spark, the rest has a fixed size."""

    def __init__(self, training: DataFrame):
        """``training`` has the texts to learn from; null texts count as empty."""
        spark = training.sparkSession
        documents = training.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
        self.words = stored(count_words(documents), "word-counts")
        head = most_frequent(self.words, HEAD).toArrow().sort_by([("n", "descending"), ("key", "ascending")])
        vocabulary = Vocabulary(list(zip(*[head[c].to_pylist() for c in ("key", "class", "n")])))
        single = spark.createDataFrame([(k,) for k in vocabulary.outputs], "key long")
        by_class = self.words.join(F.broadcast(single), "key", "left_anti").groupBy("class").agg(F.count("n"), F.sum("n")).collect()
        size = np.zeros((CLASSES, 2))
        for c, distinct, n in by_class:
            size[c] = distinct, n
        self.total, self.distinct = self.words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
        self.vocabulary = spark.sparkContext.broadcast(vocabulary)
        encoded = stored(encode_outputs(documents, self.vocabulary), "outputs")
        say = fit_kinds(count_near(encoded))
        say = np.rint(4096 * say).astype(np.int32)  # whole steps, whose sums are exact and take half the memory
        by_token, by_kind, whole = joined_contexts(*count_contexts(encoded, say))
        by_token[:, :CLASSES] -= np.log(size[:, 1] + SMOOTHING * (size[:, 0] + 1))
        self.tables = spark.sparkContext.broadcast((say, by_token.astype(np.float32), by_kind.astype(np.float32), whole.astype(np.float32)))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, n_tokens, n_known, unigram_sum (log10 of each token's
    smoothed count, summed) and score, the log10 probability of the text with its end."""
    vocabulary, tables = model.vocabulary, model.tables

    def run(batches):
        words = WordCache(vocabulary.value.describe)
        say, by_token, by_kind, whole = tables.value
        for batch in batches:
            for part in slices(batch, 256):
                found, sizes = _text_tokens(part.column("text").to_pylist(), words, "q")
                output, key, count = found.reshape(-1, 3).T.copy()
                begins = np.cumsum(sizes) - sizes
                before = _before(output, begins)
                logs = np.where(count >= 0, np.log10(np.maximum(count, 0) + SMOOTHING), 0)
                kind = kinds_before(output, begins, say)
                value = (by_token[before, output] + by_kind[kind, output] - whole[before, kind]) / np.log(10) + np.where(output < CLASSES, logs, 0)
                rare = np.flatnonzero(count < 0)
                owner = np.repeat(np.arange(len(part)), sizes)[rare]
                row, none = part.column("row").to_numpy(), np.zeros(len(rare))
                ids = part.column("doc_id").to_pylist()
                own_key = row * np.int64(0x1E3779B97F4A7C15)  # spreads these rows over the join's partitions
                yield {"row": np.concatenate([row, row[owner]]), "doc_id": ids + [None] * len(rare),
                       "key": np.concatenate([own_key, key[rare]]), "word": np.arange(len(row) + len(rare)) >= len(row),
                       "n_tokens": np.concatenate([sizes, none]).astype(np.int64),
                       "n_known": np.concatenate([np.add.reduceat(count > 0, begins, dtype=np.int64), none]).astype(np.int64),
                       "unigram_sum": np.concatenate([np.add.reduceat(logs, begins), none]),
                       "score": np.concatenate([np.add.reduceat(value.astype(float), begins), none])}

    rows = with_row_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")))
    parts = map_arrow(rows.select("row", "doc_id", "text"), run, "row long, doc_id long, key long, word boolean, n_tokens long, "
                      "n_known long, unigram_sum double, score double")
    looked_up = F.when(F.col("word"), F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).otherwise(0.0)
    return parts.join(model.words.select("key", "n"), "key", "left") \
        .select("row", "doc_id", "n_tokens", (F.col("n_known") + F.when(F.col("word") & F.col("n").isNotNull(), 1).otherwise(0)).alias("n_known"),
                (F.col("unigram_sum") + looked_up).alias("unigram_sum"), (F.col("score") + looked_up).alias("score")) \
        .groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "unigram_sum", "score")])
