"""One ready-to-run query per corpus operator: ``query(spark, tables_dir) -> DataFrame``.

They run on documents.parquet, labels.parquet, pages.parquet and embeddings.parquet below ``tables_dir``. Tokenizer
files are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import (alignment, language_id, language_model, order_minhash, packing, piece_encoding, quality_rules, shards, simhash, suffix_dedup,
               toxicity, warc, whitening)
from .frames import stored, with_row_id

SEQUENCE_TOKENS = 2048
SHARDS = 24


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Documents are dealt into folds by a checksum of their id, so a document keeps its fold."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def near_duplicate_components(spark, tables_dir):
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, radius=3) \
        .select("doc_id", "fingerprint", "component_id")


def packed_sequences(spark, tables_dir):
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pieces.join(packing.assign_sequences(pieces, SEQUENCE_TOKENS), ["row", "piece"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark, tables_dir):
    """Predicted language of every document; a third of the documents is never learned from."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(_fold(3) != 1).select("text", "lang"), tokenizer_file("piece_bpe_32k.model"))
    return language_id.predict(docs, model).select(F.col("doc_id").cast("long").alias("doc_id"), (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def edit_fingerprints(spark, tables_dir):
    """Fingerprints of every document and of an edited text, whose second half is the start of the
    next document, with their likeness."""
    rows = order_minhash.in_id_order(with_row_id(_table(spark, tables_dir, "documents").select("doc_id", "text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substring(F.col("next_text"), F.lit(1), half))
    rows = rows.select("place", "row", "next_row", "doc_id", "text", edited.alias("edited"))
    known = rows.select("place", "row", "next_row", "doc_id", F.length("text").cast("long").alias("n_chars"),
                        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    prints = {}
    for name in ("text", "edited"):
        kmers = order_minhash.packed_kmers(rows.select("place", "row", name), name, "kmers")
        prints[name] = order_minhash.fingerprints(kmers, ["place", "row"], "kmers")
    found = known.join(prints["text"], ["place", "row"]) \
        .join(prints["edited"].withColumnRenamed("fingerprint", "edited_fingerprint"), ["place", "row"])
    found = stored(found.drop("place"), "fingerprints")
    following = found.select(F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(following, "next_row").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        order_minhash.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        order_minhash.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def piece_round_trip(spark, tables_dir):
    """Digests of every document's piece ids and of the text decoded from them."""
    encoded = piece_encoding.encode_documents(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_passages(spark, tables_dir):
    """What is left of every document without passages that stand earlier in the corpus."""
    runs = F.transform("removed", lambda r: r["end"] - r["start"])
    return suffix_dedup.remove_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(runs, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark, tables_dir):
    """Shard and slot of every document; shards hold equally many documents and lie close together
    in language, source and size."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
                                                         F.crc32(text).alias("text_crc32"))
    return shards.curve_shards(docs, ["lang", "source", "size"], SHARDS, ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_probabilities(spark, tables_dir):
    """Log-probability of every document under the language model and by word frequency alone; a tenth
    of the documents is never learned from."""
    docs = _table(spark, tables_dir, "documents")
    model = language_model.LanguageModel(docs.where(_fold(10) != 0))
    every = F.log10(F.lit(model.total + language_model.SMOOTHING * (model.distinct + 1)))
    return language_model.score_documents(docs, model).select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("unigram_sum") - F.col("n_tokens") * every).alias("base_score"), "score")


def quality_verdicts(spark, tables_dir):
    """Counts behind the quality rules and the verdict on every document."""
    docs = _table(spark, tables_dir, "documents")
    featured = stored(quality_rules.with_features(docs.select("doc_id", "lang", "text")).drop("text"), "features")
    levels = quality_rules.certified_levels(quality_rules.good_documents(featured, _table(spark, tables_dir, "labels")))
    failed = (F.col("features.n_words") < 50) | (100 * F.col("features.n_repeat_words") > 50 * F.col("features.n_words"))
    return featured.select("doc_id", *[f"features.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                           failed.alias("base_failed"), (~failed & quality_rules.accepted(levels)).alias("kept"))


def archived_pages(spark, tables_dir):
    """Every page's record in the web archives written from the table. The table has no capture time;
    pages count as captured one second apart in the order of their ids."""
    at = F.date_format(F.timestamp_seconds(F.coalesce(F.col("page_id"), F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return warc.archive_pages(_table(spark, tables_dir, "pages").withColumn("captured_at", at)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset",
        "index_part", "index_place")


def whitened_embeddings(spark, tables_dir):
    """Every embedding's first four whitened components, with how far the vector lies from the mean."""
    vectors = _table(spark, tables_dir, "embeddings")
    model = whitening.fit(vectors)
    explained = F.element_at(F.array(*[F.lit(float(e)) for e in model.explained[:4]], F.lit(0.0)), F.col("component"))
    return whitening.whiten(vectors, model, 4).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(model.identity_error(4)).alias("identity_error"))


def token_alignment(spark, tables_dir):
    """How the tokens of two tokenizers overlap in every document, and how usual those overlaps are in the corpus."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), pieces)
    return aligned.drop("pairs").join(alignment.link_counts(aligned, alignment.piece_count(pieces)), "row") \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def toxicity_scores(spark, tables_dir):
    """How likely every document is toxic; a quarter of the documents is never learned from."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.train(docs.where(_fold(4) != 2), labels.where(_fold(4) != 2))
    return toxicity.score(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
