"""Cleans a table of documents in stages and encodes what is left as token ids.

Each stage takes all documents that the one before it kept. Rows that share a doc_id are one
document and stay or go together; rows without a doc_id stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, decontamination, jaccard_join, line_dedup, toxicity
from kestrel.llm.queries import is_held_out, vocabulary
from kestrel.session import stored
from kestrel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    learn = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").filter(~is_held_out())
    model = toxicity.train(docs, learn)
    return toxicity.score(docs, model).filter("score < 0.5").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that they share with two others or more."""
    kept = line_dedup.drop_repeated_lines(docs)
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar ones, that of the smallest doc_id."""
    others = jaccard_join.similar_documents(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = read_table(spark, sf_dir, "benchmark")
    leaks = decontamination.contaminated(docs, items).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of its text before and after the round trip."""
    ranks = vocabulary()
    texts = docs.select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )
    encoded = byte_bpe.encode(texts, ranks).withColumn("token_ids", F.col("ids"))
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        "text_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
