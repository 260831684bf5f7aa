"""The corpus queries and the pipeline on small tables, against plain statements of what they return.

All texts and pages are made up for these tests; they include nulls, empty texts and repeated rows."""

import base64
import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from epiflow.llm import frames, language_id, queries, shards, suffix_dedup, warc, words
from epiflow.session import work_dir

LANGUAGES = {"en": "the and of to in is that for it with as was on be at by this have from or",
             "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch"}
RNG = random.Random(8)


def prose(language, words_=90):
    vocabulary = LANGUAGES[language].split()
    return " ".join(RNG.choice(vocabulary) + RNG.choice(["", "", RNG.choice(vocabulary), ",", "."]) for _ in range(words_))


@pytest.fixture(scope="module")
def tables(spark):
    texts = [(prose(lang), lang) for lang in ("en", "de") for _ in range(60)]
    texts += [(None, None), ("", "en"), ("12 34 !", "en"), ("#### &&&& " * 80, "en"), ("Same line\nSame line\n" * 3 + "a b c a b c", "en"),
              texts[0], texts[0], (texts[1][0] + " more", "en"), ("жщф цъы " * 60, None)]
    rows = [(i, t, lang, f"s{i % 3}", len(t or "")) for i, (t, lang) in enumerate(texts)] + [(5, texts[5][0], "en", "s", 1)]
    path = work_dir(spark, "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5).write.parquet(path + "/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(path + "/labels.parquet")
    return path, rows


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def test_row_numbers_last_when_files_are_split_differently(spark, tables):
    docs = spark.read.parquet(tables[0] + "/documents.parquet")
    found = []
    for size in ("128m", "2k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        if not found:
            rows = frames.numbered(docs)
        found.append(Counter(map(tuple, rows.collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len({r[-1] for r in found[0]}) == len(tables[1])


def test_only_frames_that_just_read_files_are_numbered_by_place(spark, tables):
    docs = spark.read.parquet(tables[0] + "/documents.parquet")
    by_place = lambda df: frames._place_in_files(df) is not None
    assert by_place(docs.where("doc_id > 3").select("doc_id"))
    for df in (docs.union(docs), docs.join(docs.select("doc_id"), "doc_id"), docs.distinct(), spark.range(3)):
        rows = frames.numbered(df)
        assert not by_place(df) and rows.select("row").distinct().count() == df.count()


def test_passages_are_cut_from_the_right_rows_when_cores_change(spark, tables, monkeypatch):
    docs, split = spark.read.parquet(tables[0] + "/documents.parquet"), iter(["2k", "1m", "3k", "128m"] * 9)

    def stored(df, name):
        out = frames.stored(df, name)
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(split))
        return out
    monkeypatch.setattr(suffix_dedup, "stored", stored)
    found = Counter((r.doc_id, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect())
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    seen, want = set(), Counter()
    for doc_id, text, *_ in sorted(tables[1], key=lambda r: r[0]):
        text = (text or "").encode()
        gone = {b for at in range(len(text) - 99) if text[at:at + 100] in seen or text.find(text[at:at + 100]) < at for b in range(at, at + 100)}
        seen.update(text[at:at + 100] for at in range(len(text) - 99))
        want[doc_id, bytes(c for b, c in enumerate(text) if b not in gone)] += 1
    assert found == want


def test_word_caches_stay_within_their_size():
    cache = words.WordCache(lambda w: w.encode(), limit=100_000)
    for i in range(20_000):
        assert cache[f"word{i}"] == f"word{i}".encode() and cache.held <= 100_000
    before = len(cache)
    assert cache["x" * 1_000_000] == b"x" * 1_000_000 and len(cache) == before


def test_edit_fingerprints(spark, tables):
    rows = sorted({r[0]: r[1] or "" for r in tables[1]}.items())
    found = defaultdict(list)
    for r in queries.edit_fingerprints(spark, tables[0]).collect():
        found[r.doc_id].append(r)
    by_text = defaultdict(set)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        r = found[doc_id][-1]
        half = len(text) // 2
        assert r.n_chars == len(text) and 0 <= r.near_edited <= 1 and (r.near_next == 1 or text != following)
        if doc_id not in (4, 5):  # one id is given twice, so its rows follow each other
            assert r.edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
        by_text[text].add(r.fingerprint)
    assert all(len(f) == 1 for f in by_text.values()) and sum(map(len, found.values())) == len(tables[1])


def test_text_probabilities(spark, tables):
    def tokens(text):
        return (text or "").lower().split() + [None]
    counts = Counter(t for i, text, *_ in tables[1] if fold(i, 10) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    rows = queries.text_probabilities(spark, tables[0]).collect()
    texts = {r[0]: r[1] for r in tables[1]}
    assert len(rows) == len(tables[1])
    for r in rows:
        ts = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in ts)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 10) == 0, len(ts), sum(t in counts for t in ts), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_quality_verdicts(spark, tables):
    texts = {r[0]: r[1] or "" for r in tables[1]}
    for r in queries.quality_verdicts(spark, tables[0]).collect():
        text = texts[r.doc_id]
        ws, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        windows = Counter(zip(ws, ws[1:], ws[2:]))
        repeated = len({i + k for i in range(len(ws) - 2) if windows[tuple(ws[i:i + 3])] > 1 for k in range(3)})
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(ws) < 50 or 100 * repeated > 50 * len(ws)) and not (r.base_failed and r.kept)


def test_languages_are_summed_over_all_segmentations():
    model = language_id.LanguageModel(queries.tokenizer_file("piece_bpe_32k.model"), ["x"])
    rng = np.random.default_rng(2)
    size = len(model.pieces.texts)
    model.table[:size, 0] = rng.random(size) / size
    chance = dict(zip(model.pieces.texts, model.table[:size, 0]))

    def total(word):
        ways = [1.0]
        for end in range(1, len(word) + 1):
            ways.append(sum(ways[at] * chance.get(word[at:end], 1e-7 if end - at == 1 else 0) for at in range(end)))
        return ways[-1]
    asked = ["a", "international", "straßenbahn", "щжф", "understanding" * 2]
    assert np.allclose(model.log_likelihoods(asked)[:, 0], [math.log(total(w)) for w in asked])
    # Far too long for a plain product; its halves only meet in pieces across the middle.
    long = model.log_likelihoods(["ab" * 40_000, "ab" * 20_000])[:, 0]
    assert np.isfinite(long).all() and long[0] == pytest.approx(2 * long[1], rel=1e-3)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = shards.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_let_readers_skip_files(spark):
    rows = [(i, RNG.choice(["de", "en", "es", "fr"]), RNG.randrange(1000), 7, 8) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size int, _part int, _curve int")
    found = shards.curve_shards(docs, ["lang", "size"], 16, ["doc_id"])
    assert found.columns == [*docs.columns, "shard", "slot"] and shards.curve_shards(docs.limit(0), ["lang", "size"], 16, ["doc_id"]).count() == 0
    held, sizes = defaultdict(set), defaultdict(list)
    for r in found.collect():
        held[r.lang].add(r.shard)
        sizes[r.shard].append(r["size"])
    assert sum(map(len, held.values())) / 4 <= 8
    assert np.mean([min(s) <= 100 for s in sizes.values()]) <= 0.6


def test_archived_pages_equal_brute_force(spark, tmp_path):
    htmls = [None, "", "<p>é</p>\r\n\r\n", "x" * 5000, "WARC/1.1\r\n"] + ["".join(RNG.choices("ab<>\n", k=3)) for _ in range(40)]
    rows = [(i, RNG.choice(["http://b.example.com/x", "https://www.a.example.com/y z", "c", None]), RNG.choice(htmls), RNG.choice([None, f"2026-01-01T00:00:{i % 60:02}Z"]))
            for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at string").repartition(4).checkpoint()
    path = work_dir(spark, "archive-test")
    warc.write_archives(pages, path)
    index = warc.merged_index(warc.read_captures(spark, path), range_captures=50).collect()
    first = {}
    for i, _, html, _ in rows:
        first.setdefault(html or "", i)
    for r in index:
        html = rows[r.page_id][2] or ""
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        own = first[html] == r.page_id
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(html.encode()), digest, "response" if own else "revisit", None if own else first[html])
    assert sorted(r.page_id for r in index) == list(range(300)) and len({r.index_part for r in index}) > 3
    ordered = sorted(index, key=lambda r: (r.index_part, r.index_place))
    keys = [(r.url_key, r.captured_at) for r in ordered]
    assert keys == sorted(keys)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_pipeline_stages(spark, tables):
    path, rows = tables
    docs, kept = spark.read.parquet(path + "/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = frames.stored(stage(spark, docs, path), name)
        kept[name] = docs
    assert all(df.columns == columns for name, df in kept.items() if name != "packing")
    ids = {name: Counter(r.doc_id for r in df.select("doc_id").collect()) for name, df in kept.items() if name != "packing"}
    prose_rows = set(range(120))
    # Without a letter: 120 to 122 and the symbols of 123. 128 is in a language that no label names.
    assert prose_rows <= set(ids["language_id"]) and not {120, 121, 122, 123, 128} & set(ids["language_id"])
    assert prose_rows <= set(ids["quality_rules"])
    assert not {125, 126} & set(ids["near_dedup"]) and ids["near_dedup"][5] == 1 and len(prose_rows - set(ids["near_dedup"])) <= 2
    texts = [r.text.encode() for r in kept["passage_dedup"].collect()]
    strings = Counter(t[at:at + 130] for t in texts for at in range(len(t) - 129))
    assert max(strings.values()) == 1
    packed = kept["packing"].collect()
    assert all(r.n_tokens <= 2048 for r in packed) and {i for r in packed for i in r.doc_ids} == set(ids["passage_dedup"])
    assert corpus_pipeline.run(spark, path).count() == len(packed)


def test_pipeline_stages_take_empty_tables(spark, tables):
    docs = spark.read.parquet(tables[0] + "/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables[0]).count() == 0, name
