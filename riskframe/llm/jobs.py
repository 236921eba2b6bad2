"""Ready-made jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskframe.llm import (
    byte_bpe,
    exact_dedup,
    line_dedup,
    page_wrappers,
    passage_dedup,
    permutation_index,
    simhash,
    source_divergence,
    source_mix,
    toxicity,
    url_reputation,
    vector_clusters,
)

URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rule, else by its host's reputation.

    A page shows the document whose number ends its URL's path, and is labelled by it:
    bad if the document is toxic or of low quality.
    """
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    # One row per page, as each label counts for every row of the page.
    shown = pages.select("page_id", url_reputation.number_at_end(F.col("url")).alias("doc_id")).distinct()
    outcomes = shown.join(labels, "doc_id").select("page_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    mixed = source_mix.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, which of them stays, and a digest of every text."""
    docs = _table(spark, folder, "documents")
    digests = docs.select("doc_id", F.sha2(exact_dedup.normalised(F.col("text")), 256).alias("text_sha256"))
    return exact_dedup.find_copies(docs).join(digests, "doc_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by models learnt from four fifths of the labelled ones.

    The other fifth, chosen by a checksum of the id, is marked as held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = toxicity.fit(toxicity.with_labels(docs.where("not held_out"), _table(spark, folder, "labels")))
    scored = toxicity.score(docs, model, into="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vocabulary() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    tokens = byte_bpe.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary()).select("doc_id", "tokens.*")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that also stand elsewhere, with the first document that has them."""
    return passage_dedup.repeated_passages(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return permutation_index.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that an earlier document or line has already."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def source_word_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources in its language, and the words that stand out."""
    return source_divergence.audit(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with a digest of each vector's centroid."""
    found = vector_clusters.cluster(_table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = page_wrappers.main_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
