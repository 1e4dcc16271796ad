"""Corpus jobs over a folder of tables, each with its production parameters.

Every job takes ``(spark, data_dir)`` and reads the whole text of every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    learned_partitions,
    lexical_search,
    line_dedup,
    repeated_spans,
    secrets,
    top_k,
    toxicity,
    url_filter,
    whitening,
)
from kestrel.sources.tables import read_table


def vocabulary() -> bytes:
    """The rank file of the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those in plain sight, and all spans."""
    found = secrets.find_secrets(_documents(spark, data_dir))
    plain = F.filter("spans", lambda s: s["depth"] == 0)

    def count(kind: str):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        )

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares: line counts and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, data_dir), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    ranks = vocabulary()
    encoded = byte_bpe.encode(_documents(spark, data_dir), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return byte_bpe.decode(encoded, ranks).withColumn(
        "decoded_sha256", F.sha2("decoded", 256)
    ).drop("decoded")


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, linked where five-word runs agree to 0.8."""
    return jaccard_join.similar_documents(_documents(spark, data_dir), words=5, threshold=0.8)


def _finite_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding whose components are all finite numbers, as doubles in ``vector``."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    embeddings = read_table(spark, data_dir, "embeddings").filter(x.isNotNull() & finite)
    return embeddings.select("vec_id", F.transform(x, lambda v: v.cast("double")).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth embedding."""
    vectors = _finite_embeddings(spark, data_dir).withColumn(
        "vector", F.transform("vector", lambda v: F.floor(64 * v))
    )
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest vectors for every twentieth embedding, from the likeliest partitions."""
    vectors = _finite_embeddings(spark, data_dir).filter(F.exists("vector", lambda v: v != 0))
    model = learned_partitions.fit(vectors, k=20)
    return learned_partitions.search(vectors, F.col("vec_id") % 20 == 0, model, k=20)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 directions of largest variance, each scaled to variance 1.

    Components are first turned into whole numbers, so that sums are exact. ``deviation`` is the
    squared distance from the mean, times n squared; ``explained`` a direction's share of all variance.
    """
    vectors = _finite_embeddings(spark, data_dir).withColumn(
        "vector", F.transform("vector", lambda v: F.floor(64 * v) + 1_000_000)
    )
    model = whitening.fit(vectors, components=32)
    explained = (model.variances / (model.total_variance or 1.0)).tolist()
    off = F.zip_with("vector", F.lit(model.sums.tolist()), lambda x, total: model.n * x - total)
    return (
        whitening.whiten(vectors, model)
        .withColumn("deviation", F.aggregate(off, F.lit(0).cast("long"), lambda total, x: total + x * x))
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.element_at(F.lit(explained), F.col("place") + 1).alias("explained"),
            F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
        )
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model from the labelled documents outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    learn = labels.filter(~is_held_out())
    return toxicity.train(_documents(spark, data_dir), learn)


def is_held_out() -> Column:
    """A fifth of the documents, by a checksum of their doc_id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples that it rests on."""
    scored = toxicity.score(_documents(spark, data_dir), toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "neighbours",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains at least half of a benchmark item, with the item."""
    items = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    return decontamination.contaminated(_documents(spark, data_dir), items)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit the words of each benchmark item best."""
    items = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    return lexical_search.search(_documents(spark, data_dir), items, k=50)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that each document repeats, from others or itself, and where they stay."""
    return repeated_spans.repeated_spans(_documents(spark, data_dir))


#: Hosts and starts of paths that are known to be good or bad.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page, by rule or by a language model of its URL."""
    return url_filter.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
