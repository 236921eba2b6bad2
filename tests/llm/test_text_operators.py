"""Corpus operators against brute force on small rows, with nulls, repeats and odd texts among them."""

import collections
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from riskframe.llm import byte_bpe, exact_dedup, jobs, line_dedup, passage_dedup, permutation_index, simhash, source_mix, token_counts, toxicity, url_reputation

DOCS = "doc_id long, text string, source string, count int"
WORDS = "the of and to in is with für Straße été 日本 x1 2020 - ok".split()


def made_up_docs(seed=5, n=60):
    """Made-up texts for the test."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 40))) for _ in range(n)]
    texts += [None, "", " \t\n", texts[3], texts[3].replace(" ", "\t "), texts[4] + " end", "word " * 3000]
    return [(i, t, rng.choice(["a", "b", "é", None]), i % 3) for i, t in enumerate(texts)]


def test_exact_copies(spark):
    rows = made_up_docs()
    norm = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    groups = collections.defaultdict(list)
    for i, t in norm.items():
        groups[t].append(i)
    expected = {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i) for i, t in norm.items()}
    got = exact_dedup.find_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected and len(got) == len(rows)
    assert exact_dedup.find_copies(spark.createDataFrame([(None, "x"), (None, "x")], "doc_id long, text string")).count() == 2


@pytest.mark.parametrize("dense", [1000, 2])
def test_fingerprint_groups(spark, dense):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(12)]
    bits = {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (2**64 - 1) for b in base for _ in range(12)}
    signed = [b - 2**64 if b >> 63 else b for b in bits]
    links = simhash.close_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long"), 4, dense)
    got = {r.node: r.root for r in simhash.connected_components(links).collect()}
    parent = {b: b for b in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in signed:
        for b in signed:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= 4:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    assert {b: got.get(b, b) for b in signed} == {b: root(b) for b in signed}


def test_fingerprint_by_definition():
    for _, text, *_ in made_up_docs():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.fingerprint(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_source_mix(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice("aaaaaab"), 1) for i in range(3000)] + [(3000, None, None, 1), (3001, "q", None, 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("mix", F.lit("replaced"))
    got = source_mix.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for r in got:
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert len(got) == len(rows) and sum(target.values()) == pytest.approx(sum(size.values()))
    for source, words in target.items():
        assert abs(taken[source] - words) <= max(2, 0.002 * size[source]) and words <= 3 * size[source] + 1e-6
    corpus = source_mix.take_mix(docs)
    assert corpus.columns == docs.columns and corpus.count() == sum(r.copies for r in got)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_lines_within_edits(spark):
    line = "a line that is long enough to be compared with others"
    rows = [(1, f"{line}\nshort"), (2, f"new words that no other document has in it\n{line}!\nshort"), (3, None), (4, line), (None, line), (5, line[:-9] + " something else")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "new words that no other document has in it", 3: None, 4: "", None: line, 5: rows[5][1]}


def test_short_lines_go_if_equal(spark):
    rows = [(1, "Menu\n\nHome\n\nMenu"), (2, "Menu!\n\nHome"), (3, "Home\nMenus")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "Menu\n\nHome\n", 2: "Menu!\n", 3: "Menus"}


def test_lines_that_differ_by_a_word(spark):
    words = [f"word{i}" for i in range(9)]
    texts = []
    for n in (8, 9):
        line = words[:n]
        for i in range(n):
            variants = [line[:i] + ["different"] + line[i + 1 :], line[:i] + ["additional"] + line[i:], line[:i] + line[i + 1 :]]
            texts += [(" ".join(line), " ".join(v), len(v) >= 8) for v in variants]
    texts.append((" ".join(words), " ".join(["other", *words[1:8], "words"]), False))
    # Each pair has words of its own, so that it meets no other pair.
    rows = [(2 * k + j, re.sub(r"(\w+)", rf"\1x{k}", t[j])) for k, t in enumerate(texts) for j in (0, 1)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: "" if i % 2 and texts[i // 2][2] else text for i, text in rows}


@pytest.mark.parametrize("edits,dense,size", [(1, 500, 8), (2, 500, 8), (1, 3, 8), (2, 3, 8), (1, 3, 150)])
def test_earliest_similar_lines(spark, edits, dense, size):
    """Against edit distances of all pairs; long lines, most of them alike, are segmented several times."""
    rng = random.Random(3)
    start = "".join(rng.choice("abcd") for _ in range(size - 8))
    lines = sorted({start[: (cut := rng.randint(0, len(start)))] + "".join(rng.choice("ab") for _ in range(rng.randint(6, 9))) + start[cut:] for _ in range(120)})
    lines += [line[:at] + "x" + line[at + 1 :] for line in lines[:10] for at in (0, size // 2)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "first int, text string").withColumn("line", F.xxhash64("text"))
    found = line_dedup.within_edits_of_earlier(df, edits, dense).groupBy("line").agg(F.min("near_first").alias("near"))
    got = {r.first: r.near for r in found.join(df, "line").collect()}
    pairs = df.select(F.col("first").alias("near"), F.col("text").alias("x")).join(df.select("first", "text"), F.col("near") < F.col("first"))
    close = pairs.where(F.levenshtein("x", "text") <= edits).groupBy("first").agg(F.min("near").alias("near"))
    assert got == {r.first: r.near for r in close.collect()}


def test_bpe_like_the_library(spark):
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = made_up_docs() + [(900, "a  b \n c\x1c  'll it's\r\n ", None, 0), (901, "<|endoftext|>" + "z" * 5000, None, 0)]
    got = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(rows, DOCS), ranks), ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_prefix_tables_grow_and_follow_edits():
    encoder = byte_bpe.PrefixEncoder(byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    table = encoder.last_tokens(b"internation")
    assert encoder.last_tokens(b"internationalisation", table) == encoder.last_tokens(b"internationalisation")
    assert encoder.last_tokens(b"interval", table[:6]) == encoder.last_tokens(b"interval")


def test_token_counts_across_blocks(spark):
    rng = np.random.RandomState(0)
    tokens = np.where(rng.rand(400) < 0.1, 9, rng.randint(0, 9, 400)).astype("<u2")
    for size in (1, 7, 400):
        blocks = [("f", i // size, tokens[i : i + size].tobytes()) for i in range(0, 400, size)] + [("g", 0, None)]
        got = token_counts.count_tokens(spark.createDataFrame(blocks, "file string, block int, data binary"), 9).orderBy("document").collect()
        parts = "".join(map(str, tokens)).split("9")
        assert [r.tokens for r in got] == [len(p) for p in parts[:-1]] + [len(parts[-1])] * bool(parts[-1])
        assert [r.document for r in got] == list(range(len(got)))


def test_repeated_passages(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    passage = text(80)
    rows = [(i, text(100)) for i in range(20)] + [(50, f"{text(30)} {passage} {text(9)}"), (51, passage + text(40)), (52, None), (None, passage)]
    got = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.first_id, r.kept) for r in got} == {50: (50, True), 51: (50, False)}
    for r in got:
        assert dict(rows)[r.doc_id].encode()[r.start : r.end].decode() in passage and r.end - r.start > 200


def test_nearest_vectors(spark):
    rng = np.random.RandomState(1)
    vectors = rng.randn(1500, 16).round(3)
    vectors[100:130] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (None, [1.0] * 16)]
    got = collections.defaultdict(list)
    for r in permutation_index.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {}
    for q in range(0, 1500, 50):
        cosine = (unit @ unit[q]).round(12)
        best[q] = [int(i) for i in np.lexsort((np.arange(1500), -cosine)) if i != q][:5]
    assert got[50] == best[50] and set(got) == set(best)
    assert np.mean([len(set(got[q]) & set(best[q])) / 5 for q in best]) >= 0.9


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    # Made-up mild insults for the test.
    rows = [(" ".join(rng.choice(WORDS) for _ in range(40)) + (rng.choice([" you nitwit", " blockhead!"]) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    model = toxicity.fit(spark.createDataFrame(rows[:500] + [("x", None), (None, 0)], "text string, toxic int"))
    scored = toxicity.score(spark.createDataFrame(rows[500:] + [(None, 0), ("", 0)], "text string, toxic int"), model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    unlabelled = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert [r.toxicity for r in toxicity.score(spark.createDataFrame([("a",)], "text string"), unlabelled).collect()] == [0.0]


def test_url_verdicts(spark):
    rules = (("net/", "block"), ("example.net/en/", "allow"))
    urls = ["http://A.example.NET/en/1?x", "https://example.net/de", "http://x.org/a#b", None, "no url", "http://bad.example.com/1", "http://notnet/"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://bad.example.com/{i}") for i in range(40)] + [(200 + i, f"http://good.example.com/{i}") for i in range(40)]
    labels = [(100 + i, True) for i in range(40)] + [(200 + i, False) for i in range(40)] + [(None, True), (3, None)]
    got = {r.page_id: r for r in url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad boolean"), rules).collect()}
    assert len(got) == len(pages)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(7)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/de", "net/", "block"),
        ("x.org", "/a", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("bad.example.com", "/1", None, "block"),
        ("notnet", "/", None, "allow"),
    ]
    assert got[200].verdict == "allow"


def test_pages_are_labelled_by_the_document_in_their_url(spark, scratch):
    ends = ["", ".html", "/", "?page=2", "#top"]
    pages = [(i, f"http://{'bad' if i < 40 else 'good'}.example.com/en/{1000 + i}{ends[i % 5]}") for i in range(80)]
    pages += [(80, "http://good.example.com/en/about"), (81, None)]
    # The labels of documents 0 to 79 belong to no page.
    labels = [(1000 + i, int(i < 40), 1) for i in range(80)] + [(i, int(i >= 40), 1) for i in range(80)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    got = {r.page_id: r.verdict for r in jobs.url_verdicts(spark, scratch).collect()}
    assert got == {i: "block" if i < 40 else "allow" for i in range(82)}


def test_tables_of_any_number_of_ngrams():
    rng = np.random.RandomState(1)
    for n in (0, 1, 5, 300_000):
        grams = np.unique(rng.randint(0, 1 << 40, n))
        table = toxicity.GramTable(grams, np.arange(len(grams), dtype=np.float32))
        assert np.array_equal(table[grams], np.arange(len(grams))) and np.isnan(table[np.array([1 << 41, (1 << 41) + 1])]).all()
