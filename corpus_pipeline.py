"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it kept, from Parquet in the shared work folder.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from epiflow.llm import language_id, packing, quality_rules, simhash, suffix_dedup
from epiflow.llm.frames import fresh_name, numbered, stored
from epiflow.llm.queries import SEQUENCE_TOKENS, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in a language that the labelled documents don't have.

    A tenth of the labelled documents is kept from training and tells how familiar known languages look."""
    labelled, held_out = docs.select("text", "lang"), F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    model = language_id.train(labelled.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    limit = language_id.least_familiar(labelled.where(held_out), model)
    found = language_id.predict(docs.select("text", F.struct("*").alias("document")), model, ["document"])
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("per_letter") >= limit)).select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the certified quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    row = fresh_name(docs, "row")
    rows = numbered(docs, row)
    counted = stored(quality_rules.with_features(rows.select(row, "doc_id", "lang", "text")).drop("text"), "features")
    levels = quality_rules.certified_levels(quality_rules.good_documents(counted, labels))
    rejected = counted.where(~quality_rules.accepted(levels)).select(row)
    return rows.join(rejected, row, "left_anti").drop(row)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; drop documents of which nothing is left."""
    return suffix_dedup.cut_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("near_dedup", without_near_duplicates),
    ("passage_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
