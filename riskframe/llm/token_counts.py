"""Tokens per document in flat token files, by scanning for the end-of-document token.

The files are plain arrays of token ids without an index. They are read in blocks that
know nothing of each other; running totals over the blocks of a file then give every
document its number and its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riskframe.session import cut_lineage

BLOCK_TOKENS = 1 << 20


def token_blocks(spark: SparkSession, path: str, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``block`` (from 0) and ``data`` of all files in a folder.

    Spark reads a file as a whole before it is cut, so token files should be written in
    parts that fit into memory several times; 2 GB is the most that it reads.
    """
    files = spark.read.format("binaryFile").load(path)
    size = token_bytes * block_tokens
    blocks = files.where("length > 0").select(
        F.col("path").alias("file"), "content", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size).cast("int"))).alias("block")
    )
    return blocks.select("file", "block", F.substr("content", F.col("block") * size + 1, F.lit(size)).alias("data"))


def count_tokens(blocks: DataFrame, end_token: int, token_type: str = "<u2") -> DataFrame:
    """``file``, ``document`` (its number in the file, from 0), ``start`` and ``tokens``, the end token not counted.

    ``blocks`` has ``file``, ``block`` and ``data``, whole little-endian tokens each; blocks are numbered in order and may
    have any length, null data counts as empty. Two end tokens in a row enclose an empty document. Tokens after
    the last end token form a document of their own, without one. No blocks give no rows.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, block, data in zip(batch["file"], batch["block"], batch["data"]):
                tokens = np.frombuffer(data or b"", token_type)
                ends = np.flatnonzero(tokens == end_token)
                # The last row stands for the end of the block, which ends no document.
                yield pd.DataFrame({"file": file, "block": block, "place": [*ends, len(tokens)], "is_end": [True] * len(ends) + [False]})

    found = cut_lineage(blocks.select("file", "block", "data").mapInPandas(scan, "file string, block long, place long, is_end boolean"))
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    totals = found.groupBy("file", "block").agg(
        F.max("place").alias("size"), F.count_if("is_end").alias("ends"), F.max(F.when(F.col("is_end"), F.col("place"))).alias("last")
    )
    # What a block needs to know of those before it: tokens, documents ended, and where the last one ended.
    totals = totals.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    totals = totals.select(
        "file",
        "block",
        "offset",
        F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(before), F.lit(0)).alias("open_since"),
        (F.lead("block").over(in_file).isNull()).alias("is_last"),
    )
    in_block = Window.partitionBy("file", "block").orderBy("place", F.desc("is_end"))
    ends = found.join(cut_lineage(totals), ["file", "block"]).withColumn("at", F.col("offset") + F.col("place"))
    ends = ends.withColumn("start", F.coalesce(F.lag("at").over(in_block) + 1, F.col("open_since")))
    ends = ends.withColumn("document", F.col("documents") + F.row_number().over(in_block) - 1)
    ends = ends.where(F.col("is_end") | (F.col("is_last") & (F.col("at") > F.col("start"))))
    return ends.select("file", "document", "start", (F.col("at") - F.col("start")).alias("tokens"))
