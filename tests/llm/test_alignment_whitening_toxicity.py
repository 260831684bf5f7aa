"""Token alignment, whitening and toxicity against brute force. All texts and vectors are made up for these tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from epiflow.llm import alignment, toxicity, whitening

from .test_corpus_operators import odd_texts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


# ------------------------------------------------------------------------------------- alignment

def aligned_by_hand(texts):
    """Groups and links of every text, byte by byte, with the libraries' own tokenizers."""
    tokenizer, model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    letters = alignment._byte_letters()
    out = []
    for text in texts:
        whole = " " + (text or "")
        a = tokenizer.encode(whole, add_special_tokens=False).ids
        b = model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != whole.encode() or b"".join(b_bytes) != whole.encode():
            out.append(([], []))
            continue
        owners = [[k for k, t in enumerate(tokens) for _ in t] for tokens in (a_bytes, b_bytes)]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(*owners)))]
        groups, held = [], ([], [])
        for at, (i, j) in enumerate(zip(*owners)):
            ends = [at + 1 == len(o) or o[at + 1] != o[at] for o in owners]
            for k, (ids, token) in enumerate(((a, i), (b, j))):
                if ends[k]:
                    held[k].append(ids[token])
            if all(ends):
                groups.append(held)
                held = ([], [])
        out.append((groups, links))
    return out


def test_alignment_equals_brute_force(spark):
    texts = [None, "", "a ▁ b", "x" * 3000, "the cat", "the cat", *odd_texts(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).checkpoint()
    want = aligned_by_hand(texts)
    counts = Counter(link for _, links in want for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    aligned = alignment.align(docs, BYTES, PIECES)
    for common in (0, 40, 1 << 20):  # pairs looked up by a join only, partly and not at all
        rows = aligned.join(alignment.link_counts(aligned, alignment.piece_count(PIECES), common), "row").collect()
        assert len(rows) == len(texts)
        for r in rows:
            groups, links = want[r.doc_id]
            written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links))
            assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
            assert (r.count_sum, r.n_best) == (sum(counts[x] for x in links), sum(counts[x] == most[x[1]] for x in links))


def test_products_equal_dense_ones():
    rng = np.random.default_rng(3)
    for _ in range(50):
        cuts = [np.unique(np.append(rng.integers(1, 60, rng.integers(1, 30)), 60)) for _ in range(2)]
        a, b = (np.diff(c, prepend=0) for c in cuts)
        dense = [(np.arange(60) >= (np.cumsum(s) - s)[:, None]) & (np.arange(60) < np.cumsum(s)[:, None]) for s in (a, b)]
        shared = dense[0].astype(int) @ dense[1].T.astype(int)
        for block in (7, 1000):
            i, j, size = alignment.overlap_links(a, b, block)
            assert np.array_equal(np.argwhere(shared), np.stack([i, j], 1)) and np.array_equal(shared[i, j], size)
        groups = alignment.groups_of(a, b)
        i, j = alignment.group_links(*groups)
        assert np.array_equal(np.argwhere(groups[0][:, None] == groups[1]), np.stack([i, j], 1))


def test_long_texts_are_encoded_in_parts(monkeypatch):
    text = " ".join(random.Random(4).choices(["the", "cat's", "12", "é", "", "a-b", "\n"], k=2000))
    pair = alignment.TokenizerPair(BYTES, PIECES)
    whole = pair.encode([text])[0]
    monkeypatch.setattr(alignment, "LONG_TEXT", 100)
    assert all(np.array_equal(x, y) for x, y in zip(whole, pair.encode([text])[0]))


def test_alignment_of_an_empty_table(spark):
    aligned = alignment.align(spark.createDataFrame([], "doc_id long, text string, row int"), BYTES, PIECES)
    assert alignment.link_counts(aligned, alignment.piece_count(PIECES)).count() == 0


# ------------------------------------------------------------------------------------- whitening

def test_whitening_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(0, 1, (400, 6)) @ rng.normal(0, 1, (6, 6))).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:150] * 2)]
    rows += [(-1, None), (-2, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (-3, [float("nan")] * 6), (-4, [float("inf")] + [0.0] * 5), (7, vectors[7]), (None, vectors[8])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4).checkpoint()
    x = {r: np.floor(256 * np.array(v)).astype(np.int64) for r, v in rows if r is None or r >= 0}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]

    model = whitening.fit(table)
    assert (model.n, model.sums) == (n, sums.tolist())
    assert np.allclose(model.eigenvalues, values, rtol=1e-10) and np.allclose(np.abs(model.components.T @ components), np.eye(6), atol=1e-9)
    assert model.identity_error(4) < 1e-9
    found = whitening.whiten(table, model, 4).collect()
    assert Counter(r.vec_id for r in found) == Counter({i: 4 * k for i, k in Counter(i for i, _ in rows if i is None or i >= 0).items()})
    signs = np.sign((model.components * components).sum(0))
    for r in found:
        k = r.component - 1
        assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert r.whitened == pytest.approx(signs[k] * (x[r.vec_id] - sums / n) @ components[:, k] / values[k] ** 0.5, abs=1e-8)


def test_whitening_of_few_or_flat_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 0.0]), (2, [2.0, 4.0, 0.0]), (3, [4.0, 8.0])], "vec_id long, embedding array<double>")
    model = whitening.fit(table)
    assert len(model.eigenvalues) == 1 and model.explained[0] == pytest.approx(1) and whitening.whiten(table, model, 4).count() == 3
    for few in (table.limit(0), table.limit(1), table.selectExpr("vec_id", "cast(null as array<double>) embedding")):
        assert whitening.whiten(few, whitening.fit(few), 4).count() == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    table = spark.createDataFrame([(1, [3e7]), (2, [-3e7]), (3, [0.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.deviation for r in whitening.whiten(table, whitening.fit(table), 1).collect()}
    assert found == {1: None, 2: None, 3: 0}


# -------------------------------------------------------------------------------------- toxicity

def test_toxic_texts_are_told_from_held_out_clean_ones(spark):
    # Made-up words stand for insults: every toxic text has one that begins with 'zork'.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(1200):
        toxic = i % 8 == 0
        text = rng.choices(words, k=rng.randint(5, 80)) + (["Zork" + rng.choice(words) + "!"] if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_toxic int").repartition(3).checkpoint()
    labels = docs.where("doc_id % 3 != 0").selectExpr("doc_id", "is_toxic toxic")
    model = toxicity.train(docs.where("doc_id % 3 != 0"), labels, features=256)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held_out = [(found[i] >= 0.3, toxic == 1) for i, _, toxic in rows if i % 3 == 0]
    assert sum(p == t for p, t in held_out) >= 0.98 * len(held_out)
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "zorkab " + "x" * 100_000)], "doc_id long, text string")
    scores = toxicity.score(odd, model).collect()
    assert [r.score < 0.3 for r in scores] == [True, True, False]


def test_the_corrected_risk_ignores_toxic_texts_in_the_mixture():
    # Half of the unlabelled texts are toxic; an ordinary classifier would give them a probability of a third.
    toxic, mixed = np.ones((100, 1), np.float32), np.repeat([[1], [0]], 100, axis=0).astype(np.float32)
    weights = toxicity.fit_weights(toxic, mixed, 0.5)
    scores = toxicity._sigmoid(np.array([weights.sum(), weights[-1]]))
    assert scores[0] > 0.8 and scores[1] < 0.2


def test_nothing_to_learn_from_gives_score_zero(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert [r.score for r in toxicity.score(docs, model).collect()] == [0, 0] and toxicity.score(docs.limit(0), model).count() == 0
