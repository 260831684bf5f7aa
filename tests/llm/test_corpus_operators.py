"""Corpus operators against brute force, library results and exact round trips.

All texts are made up for these tests; they include nulls, empty and repeated rows."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import zstandard
from tokenizers import Tokenizer

from epiflow.llm import (language_id, language_model, order_minhash, packing, piece_encoding, quality_rules, shards,
                         simhash, suffix_dedup, warc)
from epiflow.llm.frames import with_row_id

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, WORDS = (os.path.join(FOLDER, n) for n in ("piece_bpe_32k.model", "word_bpe_49k.json"))
ODD_PARTS = ["a", "b", "the", " ", "  ", "é", "é", "\n", "\t", "▁", "Σ", "İ", "\x1c", "\x85", "\xa0", "　", "'s", "'LL", "1",
             "23", "中", "😀", "<s>", "<|endoftext|>", "\x00", "ﬁ", "!!", "Ð"]


def odd_texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(ODD_PARTS, k=rng.randint(0, 14))) for _ in range(n)] + [" " * k + "the" for k in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    shared = ["".join(rng.choices("abcdef gh", k=rng.randint(90, 300))) for _ in range(6)]
    texts = ["".join(rng.choice([rng.choice(shared), "".join(rng.choices("abcdefg hijé\n", k=80))]) for _ in range(rng.randint(1, 5)))
             for _ in range(60)]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    rows += [(60, None, None, None), (61, "", "en", "s"), (62, texts[3], "en", None), (62, texts[3], "en", None), (None, "x y z", "en", "s"),
             (63, "a" * 600, "en", "s"), (64, " \n ", None, "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id = -1")


def test_encoders_equal_their_libraries():
    ours, library = piece_encoding.PieceEncoder(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    words, tokenizer = packing.WordBpe(WORDS), Tokenizer.from_file(WORDS)
    for text in odd_texts(1500):
        assert np.frombuffer(ours.encode(text), np.int32).tolist() == library.encode(text)
        assert np.frombuffer(words.encode(text), np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_keeps_every_row(docs, empty):
    rows = piece_encoding.encode_documents(docs, PIECES).collect()
    assert Counter(r.decoded for r in rows) == Counter((r.text or "") for r in docs.collect())
    assert piece_encoding.encode_documents(empty, PIECES).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = simhash.near_duplicate_groups(docs, 3, 3).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    label = np.array([10 ** 9 if r.doc_id is None else r.doc_id for r in rows])
    while not np.array_equal(label, new := np.where(near, label, 10 ** 9 + 1).min(1)):
        label = new
    assert [10 ** 9 if r.component_id is None else r.component_id for r in rows] == label.tolist()
    assert sum(r.keeper for r in rows) == len(set(label.tolist()))
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, empty):
    length, seen, want = 100, set(), Counter()
    for row in sorted(with_row_id(docs).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.row)):
        text = (row.text or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if text[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(text[at:at + length])
        want[row.doc_id, bytes(b for b, g in zip(text, gone) if not g)] += 1
    assert Counter((r.doc_id, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()) == want
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert suffix_dedup.cut_repeats(docs).columns == docs.columns


def test_a_passage_that_goes_on_differently_fills_no_bucket(spark):
    rng = random.Random(7)
    passage = "".join(rng.choices("abcdefgh ", k=160))
    tails = ["".join(rng.choices("abcdefgh ", k=110)) for _ in range(700)]
    rows = [(i, i, (passage + tails[i % 700]).encode()) for i in range(1000)]
    documents = spark.createDataFrame(rows, "row long, doc_id long, text binary").repartition(4).checkpoint()
    reader, held = zstandard.ZstdDecompressor(), Counter()
    for r in suffix_dedup.dealt_stretches(documents, 100, 20_000).collect():
        held[r.bucket] += len(reader.decompress(r.text))
    assert max(held.values()) < 4 * 20_000
    seen, want = set(), set()
    for row, _, text in rows:
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                want.update((row, b) for b in range(at, at + 100))
            seen.add(text[at:at + 100])
    spans = suffix_dedup.repeated_spans(documents, 100, 20_000).collect()
    assert {(r.row, b) for r in spans for b in range(r.start, r.end)} == want


def test_packing_is_gapless_and_certified(spark, docs, empty):
    pieces = packing.token_pieces(docs, WORDS, 64)
    placed = pieces.join(packing.assign_sequences(pieces, 64, items_per_partition=40), ["row", "piece"]).collect()
    assert len(placed) == pieces.count()
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *[n for _, n in parts]])[:-1].tolist() and sum(n for _, n in parts) <= 64
    assert len(by_sequence) >= packing.fewest_sequences(np.array([r.length for r in placed]), 64)
    assert packing.pack_documents(empty, WORDS).count() == 0


def test_lower_bound_is_met_by_known_optimum():
    assert packing.fewest_sequences(np.array([6, 6, 6]), 10) == 3
    assert packing.best_fit_decreasing(np.array([6, 4, 5, 5, 7, 3]), 10)[2] == 3


def test_comparing_strings_takes_bounded_memory():
    half = np.random.default_rng(4).integers(97, 123, suffix_dedup.HASHED_BYTES + 500, dtype=np.uint8)  # made-up text that repeats once
    text = np.concatenate([half, half])
    starts = np.arange(len(text) - 99)
    hashes = suffix_dedup.string_hashes(text, 100)
    assert len(hashes) == len(starts) and (hashes[:len(half) - 99] == hashes[len(half):]).all()
    tracemalloc.start()
    try:
        near = suffix_dedup.perhaps_repeated(text, starts, 100)
        later = suffix_dedup.repeated_strings(text, near, np.arange(len(near)), 100)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert later.tolist() == list(range(len(half), len(text) - 99))
    assert peak < 100 * len(text)


def test_languages(spark, docs, empty):
    english, german = "the cat sat on the mat with another cat", "der hund und die katze sind nicht auf dem dach"
    train = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language_id.train(train, PIECES)
    asked = spark.createDataFrame([(1, "the other cat"), (2, "und der andere hund"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.predict(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    untrained = language_id.train(empty, PIECES)
    assert {(r.lang_pred, r.score) for r in language_id.predict(asked, untrained).collect()} == {("und", 0.0)}


def test_language_training_keeps_words_off_the_driver(spark):
    def peak(words):  # made-up words, most of them different
        rng = random.Random(3)
        rows = [(" ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(words)), lang) for lang in ("x", "y") for _ in range(20)]
        labelled = spark.createDataFrame(rows, "text string, lang string").repartition(4).checkpoint()
        tracemalloc.start()
        try:
            language_id.train(labelled, PIECES)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
    assert peak(3000) < peak(10) + (4 << 20)


def test_language_training_counts_every_word(spark):
    texts = [("the cat sat on the mat, the end", "en"), ("der hund und die katze", "de"), ("the cat sat on the mat, the end", "en"), ("the " + "ab" * 50, "de"), ("12", "de")]
    model, whole = language_id.train(spark.createDataFrame(texts, "text string, lang string").repartition(3), PIECES), language_id.LanguageModel(PIECES, ["de", "en"])
    counts = {lang: Counter(w[:language_id.TRAINING_LETTERS] for t, k in texts if k == lang for w in re.findall("[a-z]+", t)) for lang in whole.languages}
    words = sorted(counts["de"] | counts["en"])
    for _ in range(language_id.ROUNDS):
        whole.update(whole.uses(words, np.array([[counts[lang][w] for lang in whole.languages] for w in words], float)))
    assert model.languages == whole.languages and np.allclose(model.table, whole.table, rtol=1e-9, atol=0)


def test_fingerprints_follow_the_text(docs):
    rows = with_row_id(docs)
    found = order_minhash.fingerprints(order_minhash.packed_kmers(rows.selectExpr("row", "coalesce(text, '') text"), "text", "kmers"), ["row"], "kmers")
    by_text = {}
    for r in rows.join(found, "row").collect():
        by_text.setdefault(r.text or "", set()).add(r.fingerprint)
    assert all(len(f) == 1 for f in by_text.values()) and len(by_text) > 50
    order = {r.row: r.next_row for r in order_minhash.in_id_order(rows, rows_per_bucket=9).collect()}
    ids = [r.row for r in rows.orderBy("doc_id", "row").collect()]
    assert order == dict(zip(ids, ids[1:] + ids[:1]))


def test_quality_features_and_risk(docs):
    for r in quality_rules.with_features(docs).collect():
        words = (r.text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.features.n_words, r.features.n_repeat_words) == (len(words), len(repeated))
    assert quality_rules.binomial_tail(0, 100, 0.01) == pytest.approx(0.99 ** 100)
    few = quality_rules.with_features(docs)
    assert quality_rules.certified_levels(few) == {} and few.where(quality_rules.accepted({})).count() == docs.count()


def test_languages_with_few_labels_get_a_quality_level(spark):
    # Made-up texts: clean ones, and junk of repeated symbols.
    clean, junk = " ".join(f"word{i}" for i in range(60)), "#### " * 60
    good = quality_rules.with_features(spark.createDataFrame(
        [(lang, clean) for lang, n in (("en", 450), ("de", 440), ("es", 30)) for _ in range(n)] + [("fr", junk)] * 2, "lang string, text string"))
    levels = quality_rules.certified_levels(good)
    strictest = len(quality_rules.LEVELS) - 1
    assert levels == {"en": strictest, "de": strictest, "es": strictest, "fr": None, quality_rules.OTHERS: strictest}
    asked = quality_rules.with_features(spark.createDataFrame(
        [(lang, text) for lang in ("en", "es", "fr", "it", None) for text in (clean, junk)], "lang string, text string"))
    kept = {(r.lang, r.text == junk) for r in asked.where(quality_rules.accepted(levels)).collect()}
    assert kept == {("en", False), ("es", False), ("fr", False), ("fr", True), ("it", False), (None, False)}


def test_shards_are_even_and_gapless(docs, empty):
    rows = shards.curve_shards(docs, ["lang", "doc_id"], 5, ["doc_id"]).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == docs.count()


def test_language_model_is_normalised():
    rng = np.random.default_rng(1)
    neighbours, kinds = rng.poisson(2, (50, 50)).astype(float), rng.poisson(40, (6, 50)).astype(float)
    assert np.allclose(np.exp(language_model.train_vectors(neighbours, 20)).sum(1), 1)
    by_token, by_kind, whole = language_model.joined_contexts(neighbours, kinds)
    assert np.allclose(np.exp(by_token[:, None] + by_kind - whole[:, :, None]).sum(2), 1)


def test_the_kind_of_text_is_told_from_the_tokens_before():
    rng = np.random.default_rng(2)
    windows = np.zeros((200, language_model.OUTPUTS), np.float32)
    for k, row in enumerate(windows):  # two kinds of text with words of their own
        np.add.at(row, rng.integers(0, 20, 64) + 100 * (k % 2), 1)
    say = language_model.fit_kinds(windows, 2)
    outputs, begins = np.array([5, 6, 7, 8, 105, 106, 107]), np.array([0, 4])
    kinds = language_model.kinds_before(outputs, begins, say)
    assert len(set(kinds[1:4])) == len(set(kinds[5:])) == 1 and kinds[3] != kinds[6]


def test_kinds_are_learned_from_all_texts(spark, docs):
    heads = spark.sparkContext.broadcast(language_model.Vocabulary([]))
    texts = docs.selectExpr("coalesce(cast(text as binary), x'') text")
    want, near = Counter(), language_model.MEMORY
    for row in texts.collect():
        outputs = [int.from_bytes(heads.value.output(t), "little") for t in [*row.text.lower().split(), b""]]
        for i, a in enumerate(outputs):
            want.update((a, b) for b in outputs[max(0, i - near):i] + outputs[i + 1:i + 1 + near])
    found = language_model.count_near(language_model.encode_outputs(texts, heads))
    assert {(a, b): found[a, b] for a, b in zip(*map(np.ndarray.tolist, np.nonzero(found)))} == want


def test_archives_round_trip(spark, empty):
    pages = spark.createDataFrame([(3, "http://b.example.com/x", "<p>é</p>\r\n\r\n", "2026-01-01T00:00:03Z"), (1, "http://a.example.com/", "<p>é</p>\r\n\r\n", "2026-01-01T00:00:01Z"),
                                   (2, None, None, "2026-01-01T00:00:02Z"), (4, "http://a.example.com/", "", "2026-01-01T00:00:04Z")],
                                  "page_id long, url string, html string, captured_at string")
    rows = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive_pages(pages).collect()}
    assert rows == {1: ("response", None, 13), 2: ("response", None, 0), 3: ("revisit", 1, 13), 4: ("revisit", 2, 0)}
    runs = [[1, 4, 9], [], [2, 3], [5], [0, 10]]
    assert list(warc.LoserTree(runs, lambda x: x)) == sorted(x for r in runs for x in r)
