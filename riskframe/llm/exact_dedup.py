"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riskframe.llm.joins import rows_of
from riskframe.session import cut_lineage

PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _split_repeated(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys occur more than once, and the rest.

    The repeated keys are counted with map-side partial sums and stored, so the
    joins against them are plain joins that Spark can broadcast or split when
    one key holds a large share of the rows.
    """
    repeated = cut_lineage(rows.groupBy(*keys).count().where("count > 1").select(*keys))
    return rows.join(repeated, keys, "left_semi"), rows.join(repeated, keys, "left_anti")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when their normalised forms are. Documents of a unique
    length are settled by their length, those with a unique prefix by a hash of
    their first characters; only the others have their whole text hashed.

    The row with the smallest id of each group stays. Null texts count as empty
    ones. A null id never stays beside a known one; if a whole group has null
    ids, its ``keep_id`` is null and its rows are kept. Rows that repeat an id and
    its text are counted in ``group_size`` and share one verdict. An empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    text = normalised(F.col(text_col))
    keys = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).alias("chars"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix"),
    )
    keys = cut_lineage(keys)
    same_length, lone_length = _split_repeated(keys, ["chars"])
    same_prefix, lone_prefix = _split_repeated(same_length, ["chars", "prefix"])

    survivor = cut_lineage(same_prefix.distinct()).select(
        F.col("doc_id").alias("s_id"), F.col("chars").alias("s_chars"), F.col("prefix").alias("s_prefix")
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    text = normalised(F.col("text"))
    same = (F.length(text) == F.col("s_chars")) & (F.xxhash64(F.substring(text, 1, PREFIX_CHARS)) == F.col("s_prefix"))
    hashed = rows_of(texts, survivor, F.col("doc_id"), "s_id", same).select("doc_id", F.sha2(text, 256).alias("digest"))
    hashed = cut_lineage(hashed)
    groups = cut_lineage(
        hashed.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    alone = lone_length.unionByName(lone_prefix).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    return (
        hashed.join(groups, "digest")
        .select("doc_id", "keep_id", "group_size")
        .unionByName(alone)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )
