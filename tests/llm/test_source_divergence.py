"""The audit of sources against counts by regular expression and plain arithmetic."""

import collections
import random
import re

import numpy as np
import pyarrow as pa

from riskframe.llm import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_audit(rows, min_documents, top):
    counts, documents, groups = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        counts[lang, source].update(words_of(text))
        documents.update((lang, w) for w in set(words_of(text)))
    result = []
    for lang in {g[0] for g in groups}:
        kept = [w for (l, w), n in documents.items() if l == lang and n >= min_documents]
        of_lang = {g[1]: counts[g] for g in groups if g[0] == lang}
        total = sum((c for c in of_lang.values()), collections.Counter())

        def share(c):
            size = sum(c[w] for w in kept)
            return {w: 1 + 10**9 * (c[w] + 1) // (size + len(kept)) for w in kept}

        shares, q = {s: share(c) for s, c in of_lang.items()}, share(total)
        far = lambda a, b: (a - b) * (a - b) // b
        for s, p in shares.items():
            pairs = [(-sum(far(p[w], shares[o][w]) for w in kept), o.encode(), o) for o in shares if o != s]
            result += [(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(pairs))]
            terms = [(-far(p[w], q[w]), w.encode(), w) for w in kept if of_lang[s][w] and p[w] > q[w]]
            result += [(lang, s, "term", w, -v, i + 1) for i, (v, _, w) in enumerate(sorted(terms)[:top])]
    return sorted(result)


def audited(spark, rows, **options):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, n int, term string")
    return sorted(tuple(row) for row in source_divergence.audit(docs, **options).select("lang", "source", "part", "item", "value", "rank").collect())


def test_audit_equals_plain_counts(spark):
    rng = random.Random(4)
    # Made-up words that share beginnings of 8 and more bytes, some longer than any slice.
    words = ["a", "A", "of", "abcdefgh", "abcdefghi", "abcdefghij", "Straße", "été", "日本", "x" * 64, "x" * 65, "x" * 200, "X" * 200 + "y", "x" * 200 + "z", "don't", "e-mail", "Ünit"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de"]), rng.choice(["a", "b", "é", None])) for _ in range(80)]
    rows += [(None, "en", "quiet"), ("", None, None), ("seldom", "fr", "a"), ("once", "fr", "b"), ("word " * 20000, "en", "a"), rows[0], rows[0]]
    assert audited(spark, rows, min_documents=3, top=5) == plain_audit(rows, 3, 5)


def test_empty_table(spark):
    assert audited(spark, []) == []


def test_runs_end_with_the_text():
    table = pa.table({"lang": ["", "", ""], "source": ["", "", ""], "text": ["ab", "", "cd ab"]})
    found = source_divergence.count_shard(table).to_pydict()
    assert dict(zip(found["term"], zip(found["n"], found["documents"]))) == {"ab": (2, 2), "cd": (1, 1)}


def test_shares_do_not_overflow():
    n, total = np.array([0, 7, 10**13]), np.array([3, 10**13, 2 * 10**13])
    assert source_divergence.shares(n, total).tolist() == [1 + 10**9 * (int(a) + 1) // int(b) for a, b in zip(n, total)]
