"""How the sources of a language differ in their words.

Each shard scans the Arrow buffer that holds its texts for the places where words start, and sorts
these pointers by what they point at, eight bytes at a time: pointers whose slices are equal form a run, and only runs of
longer words are sorted on by the next slice. In the end a run is a term. Its length is the number of occurrences, and the documents and
sources it runs through give the document frequency and the counts per source. Spark adds up the shards' runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskframe.session import cut_lineage

# Texts are sorted in shards of about this many bytes.
SHARD_BYTES = 32 << 20
# Pointers are sorted by slices up to this depth; the few longer words that are still together are looked up whole.
DEEPEST = 64
SHARE_UNITS = 1_000_000_000
# Cells of the table of terms by sources that a task compares at a time.
MOST_CELLS = 1 << 21

# Lower case for letters, the byte itself beyond ASCII, 0 for what separates words.
FOLDED = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 0 for b in range(256)], np.uint8)
KEPT_BYTES = np.array([(1 << 64) - (1 << (64 - 8 * size)) for size in range(9)], np.uint64)


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a folded buffer start and end; ``offsets`` are the ends of its texts, which no word crosses."""
    inside = np.concatenate([[False], data != 0, [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends


def sort_into_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each pointer, the same for all that point at equal words."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    slices = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    runs, used = np.zeros(len(starts), np.int64), 0
    rows, depth = np.arange(len(starts)), 0
    while len(rows) and depth < DEEPEST:
        left = ends[rows] - starts[rows] - depth
        key = slices[starts[rows] + depth].astype(np.uint64) & KEPT_BYTES[np.minimum(left, 8)]
        order = np.lexsort((key, runs[rows])) if depth else np.argsort(key)
        rows, key, left = rows[order], key[order], left[order]
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (runs[rows][1:] != runs[rows][:-1])
        runs[rows] = used + np.cumsum(new[:-1])
        used += len(rows)
        alone = new[:-1] & new[1:]
        rows, depth = rows[(left > 8) & ~alone], depth + 8
    seen: dict[tuple[int, bytes], int] = {}
    for row in rows.tolist():
        rest = int(runs[row]), data[starts[row] + depth : ends[row]].tobytes()
        runs[row] = used + 1 + seen.setdefault(rest, len(seen))
    return runs


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of the buffer as an Arrow column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def count_shard(shard: pa.Table) -> pa.RecordBatch:
    """Occurrences and documents of every term in every group of the shard, one row each."""
    groups = pd.MultiIndex.from_frame(shard.select(["lang", "source"]).to_pandas())
    group, names = groups.factorize()
    texts = pa.concat_arrays(shard["text"].chunks)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = FOLDED[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    starts, ends = word_pointers(data, offsets)
    runs = sort_into_runs(data, starts, ends)
    # Documents are numbered by group, so that a sorted run passes through one group after the other.
    by_group = np.argsort(group, kind="stable")
    number = np.empty(len(group), np.int64)
    number[by_group] = np.arange(len(group))
    document = number[np.searchsorted(offsets, starts, side="right") - 1]
    order = np.argsort(runs * len(group) + document, kind="stable")
    run, document = runs[order], document[order]
    place = group[by_group][document]
    new = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (place[1:] != place[:-1])])[: len(run)])
    new_document = np.concatenate([[True], (run[1:] != run[:-1]) | (document[1:] != document[:-1])])[: len(run)]
    columns = {
        "lang": pa.array(names.get_level_values(0).take(place[new]), pa.string()),
        "source": pa.array(names.get_level_values(1).take(place[new]), pa.string()),
        "term": _strings(data, starts[order][new], ends[order][new]),
        "n": pa.array(np.diff(np.append(new, len(run))), pa.int64()),
        "documents": pa.array(np.add.reduceat(new_document, new, dtype=np.int64) if len(new) else np.zeros(0, np.int64)),
    }
    return pa.RecordBatch.from_pydict(columns)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and the number of ``documents`` with it; nulls count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in batches:
            shard.append(batch)
            size += batch["text"].nbytes
            if size >= SHARD_BYTES:
                yield count_shard(pa.Table.from_batches(shard))
                shard, size = [], 0
        if size:
            yield count_shard(pa.Table.from_batches(shard))

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    runs = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return runs.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column) -> Column:
    """``n + 1`` of ``total`` in units of a billionth, rounded down, plus 1."""
    whole = lambda c, digits: c.cast(f"decimal({digits},0)")
    return (F.lit(1) + F.call_function("div", whole(F.lit(SHARE_UNITS), 10) * whole(n + 1, 19), whole(total, 19))).cast("long")


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same for arrays: long division, so that nothing overflows."""
    result, rest = np.zeros_like(n), n + 1
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // total, rest % total
    return result + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _between_sources(terms: DataFrame, groups: pd.DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``, the divergence of each source from each other one, over the terms of a task.

    ``groups`` has ``lang``, ``source`` and ``total``. The result has a row for every two sources of a language, so it
    is the larger by far.
    """
    by_lang = {lang: (part["source"].to_numpy(), part["total"].to_numpy(np.int64)) for lang, part in groups.groupby("lang")}
    places = {lang: {source: i for i, source in enumerate(sources)} for lang, (sources, _) in by_lang.items()}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                sources, totals = by_lang[lang]
                sums = values.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                step = max(1, MOST_CELLS // len(sources))
                for at in range(0, len(part), step):
                    rows = part.iloc[at : at + step]
                    sizes = rows["sources"].map(len)
                    source = np.array([places[lang][s] for names in rows["sources"] for s in names], np.int64)
                    p = np.repeat(shares(np.zeros(len(totals), np.int64), totals)[:, None], len(rows), axis=1)
                    p[source, np.repeat(np.arange(len(rows)), sizes)] = shares(np.concatenate(rows["counts"].to_list()), totals[source])
                    for i, own in enumerate(p):
                        sums[i] += ((own - p) ** 2 // p).sum(axis=1)
        for lang, sums in values.items():
            sources, k = by_lang[lang][0], len(sums)
            yield pd.DataFrame({"lang": lang, "source": np.repeat(sources, k), "item": np.tile(sources, k), "value": sums.ravel()})

    return terms.select("lang", "sources", "counts").mapInPandas(compare, "lang string, source string, item string, value long")


def audit(docs: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """How far the words of each source of a language are from the other sources', and which words stand out.

    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` an item is another source of the
    language, and its value the divergence summed over all terms kept; in part ``term`` it is one of the ``top`` terms that the source
    has more often than the language. Higher values come first, then smaller items by their UTF-8 bytes.

    Terms are runs of letters, A to Z in lower case, and are kept if ``min_documents`` rows of the language have them. Nulls in any column
    count as empty strings, repeated rows as documents of their own. A source without terms is compared too;
    in a language that keeps no term all values are 0. An empty table gives an empty result. Other columns are ignored.
    """
    counts = cut_lineage(term_counts(docs))
    by_term = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("by_source")
    )
    kept = by_term.where(F.col("documents") >= min_documents)
    terms = cut_lineage(kept.select("lang", "term", "n", F.col("by_source.source").alias("sources"), F.col("by_source.n").alias("counts")))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_n"))
    each = terms.select("lang", "term", F.col("n").alias("all"), F.explode(F.arrays_zip("sources", "counts")).alias("s"))
    each = each.select("lang", "term", "all", F.col("s.sources").alias("source"), F.col("s.counts").alias("n"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = cut_lineage(groups.select("lang", "source", (F.col("source_n") + F.col("terms")).alias("total"), (F.col("lang_n") + F.col("terms")).alias("lang_total")))

    found = _between_sources(terms, groups.where("total > 0").toPandas()).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(found, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    own = each.join(groups, ["lang", "source"]).select("lang", "source", "term", share(F.col("n"), F.col("total")).alias("p"), share(F.col("all"), F.col("lang_total")).alias("q"))
    standing_out = own.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(standing_out.withColumn("rank", rank).where(F.col("rank") <= top))
