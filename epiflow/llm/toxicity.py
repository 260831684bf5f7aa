"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Most toxic texts are never reported, so texts without a report are a mixture and not examples of
clean text. The classifier's risk on clean text is therefore estimated as its risk on the mixture
less the toxic share of it. That estimate can fall below zero only by overfitting; steps that find
it there go back up.

A text is described by the character sequences that its words hold. Those most typical of toxic
texts are kept: a text is toxic by what it has, not by what it lacks.
"""

import re
from dataclasses import dataclass, field
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, functions as F

from .frames import map_arrow, stored
from .words import WordCache, slices

TOXIC_SAMPLE, UNLABELLED_SAMPLE = 4000, 8000  # texts that the classifier is fitted to, about
FEATURES = 2048
STEPS = 300
SHRINK = 0.01  # pull of every weight towards zero, so that chance sequences count little
SIZES = (3, 4, 5, 6)  # characters of a sequence, with a mark at either end of the word
LETTERS = re.compile(r"[^\W\d_]+")


def sequences(letters: str, known=None) -> list[str]:
    """A word between its marks and the character sequences in it; with ``known`` only those that it has."""
    marked = f"^{letters}$"
    out = [marked] + [marked[at:at + size] for size in SIZES for at in range(len(marked) - size + 1)]
    return out if known is None else [s for s in out if s in known]


def text_sequences(text: str | None, of_word: dict) -> set:
    """What ``of_word`` gives for the words of a text, together."""
    return set().union(*map(of_word.__getitem__, set(LETTERS.findall((text or "").lower()))))


def sample_texts(docs: DataFrame, labels: DataFrame, toxic_sample: int, unlabelled_sample: int) -> tuple[DataFrame, float]:
    """(text, toxic) of about so many confirmed toxic and unlabelled texts, picked by hashes, and the toxic share of labelled
    documents. Equal texts are taken once."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum(F.when(F.col("toxic") == 1, 1)), F.lit(0))).first()
    texts = docs.where("text is not null").select("doc_id", "text")
    rows = texts.count()
    picked = lambda key, n, of: F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(min(1.0, n / max(1, of)) * (1 << 30))
    confirmed = F.broadcast(known.where((F.col("toxic") == 1) & picked("doc_id", toxic_sample, toxic)).select("doc_id"))  # bounded by the sample
    found = texts.join(confirmed, "doc_id").select("text", F.lit(True).alias("toxic")) \
        .unionAll(texts.where(picked("text", unlabelled_sample, rows)).select("text", F.lit(False).alias("toxic"))).distinct()
    return found, toxic / total if total else 0.0


def telling_sequences(sample: DataFrame, features: int) -> list[str]:
    """The sequences that more toxic than unlabelled texts have, those first whose share among toxic texts would surprise most if
    these were like the unlabelled ones."""
    def run(batches):
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def rows():
            for toxic, counted in counts.items():
                yield {"sequence": list(counted), "toxic": [toxic] * len(counted), "n": list(counted.values())}
                counted.clear()

        words = WordCache(sequences)
        for batch in batches:
            for part in slices(batch, 64):
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                    counts[toxic].update(text_sequences(text, words))
                if sum(map(len, counts.values())) > 500_000:
                    yield from rows()
        yield from rows()

    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, other = (float(sizes.get(k, 0)) or 1.0 for k in (True, False))
    counted = map_arrow(sample, run, "sequence string, toxic boolean, n long").groupBy("sequence").agg(
        *[F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(name) for k, name in ((True, "p"), (False, "u"))])
    p, u = (F.col("p") + 0.5) / (toxic + 1), (F.col("u") + 0.5) / (other + 1)
    surprise = p * F.log(p / u) + (1 - p) * F.log((1 - p) / (1 - u))
    return [r[0] for r in counted.where(p > u).orderBy(F.desc(surprise), "sequence").limit(features).select("sequence").collect()]


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def fit_weights(toxic: np.ndarray, mixed: np.ndarray, share: float, steps: int = STEPS) -> np.ndarray:
    """Weights and, last, the bias of a logistic classifier that minimises the non-negative risk, given the texts' features and the
    toxic ``share`` of the mixture."""
    weights = np.zeros(toxic.shape[1] + 1, np.float32)
    weights[-1] = -2
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_toxic, on_mixed = toxic @ weights[:-1] + weights[-1], mixed @ weights[:-1] + weights[-1]
        clean_risk = np.logaddexp(0, on_mixed).mean() - share * np.logaddexp(0, on_toxic).mean()
        taken_back, in_mixture = -share * _sigmoid(on_toxic) / len(toxic), _sigmoid(on_mixed) / len(mixed)
        if clean_risk >= 0:
            pull, push = taken_back - share * _sigmoid(-on_toxic) / len(toxic), in_mixture
        else:
            pull, push = -taken_back, -in_mixture
        gradient = np.append(toxic.T @ pull + mixed.T @ push + SHRINK * weights[:-1], pull.sum() + push.sum()).astype(np.float32)
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        weights -= 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


@dataclass
class ToxicityModel:
    """Weights of character sequences. Without any the score is 0 for every text."""
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -np.inf


def train(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, unlabelled_sample: int = UNLABELLED_SAMPLE,
          features: int = FEATURES) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 1 for confirmed toxic texts).

    Labels of clean text only serve to estimate how common toxic text is. Rows with nulls are left out. The samples' bounds are
    parameters, so what the driver receives doesn't grow with the corpus."""
    sample, share = sample_texts(docs, labels, toxic_sample, unlabelled_sample)
    sample = stored(sample, "toxicity-sample")
    chosen = telling_sequences(sample, features)
    place = {s: k for k, s in enumerate(chosen)}

    def run(batches):
        words = WordCache(lambda w: [place[s] for s in sequences(w, place)])
        for batch in batches:
            for part in slices(batch, 64):
                rows = np.zeros((len(part), len(place)), bool)
                for row, text in zip(rows, part.column("text").to_pylist()):
                    row[list(text_sequences(text, words))] = True
                yield {"toxic": part.column("toxic"), "features": [r.tobytes() for r in np.packbits(rows, axis=1)]}

    described = map_arrow(sample, run, "toxic boolean, features binary").toArrow()  # features / 8 bytes for each text of the sample
    toxic = described["toxic"].to_numpy()
    if not toxic.any() or toxic.all() or not chosen:
        return ToxicityModel()
    bits = np.frombuffer(b"".join(described["features"].to_pylist()), np.uint8).reshape(len(toxic), -1)
    table = np.unpackbits(bits, axis=1, count=len(chosen)).astype(np.float32)
    weights = fit_weights(table[toxic], table[~toxic], share)
    return ToxicityModel(dict(zip(chosen, weights.tolist())), float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that the text is toxic, of every row of ``docs``. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a number for each of the chosen sequences

    def run(batches):
        weights, bias = shared.value.weights, shared.value.bias
        words = WordCache(lambda w: tuple(sequences(w, weights)))
        for batch in batches:
            for part in slices(batch):
                sums = [sum(map(weights.__getitem__, text_sequences(t, words))) for t in part.column("text").to_pylist()]
                yield {"doc_id": part.column("doc_id"), "score": _sigmoid(np.array(sums, float) + bias) if weights else np.zeros(len(part))}

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), run,
                     "doc_id long, score double")
