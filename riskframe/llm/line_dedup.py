"""Lines that repeat, exactly or but for a few edits, within and across documents.

Equal lines are found by hash. Of two lines that differ by at most ``k`` edits, one
split into ``k + 1`` segments has at least one segment intact in the other, near its
own place. Segments are posted by content and line length, looked up by the
substrings of lines as long or a little longer, and lines that meet are compared in full.

Longer lines may also differ by a whole word. Two of them have half of their words in common
at the start or at the end. The words of the other half are added up as numbers, once without each of them.

Where many lines meet, no pairs are formed. Each line only learns the first place of any that is close to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from riskframe.llm.joins import rows_of
from riskframe.session import cut_lineage

# Shorter lines are compared for equality only.
MIN_CHARS = 30
# Lines of at least this many words may differ by one.
MIN_WORDS = 8
# Where more entries than this meet, what is left of the lines is compared instead of the lines in pairs.
DENSE_SEGMENT = 16
# What is left of a line is segmented again until it is this short.
SHORT_REST = 64
# Stands for a segment that was taken out of a line; a character for private use.
GAP = "\uf8f8"
# Word hashes are cut to this many bits, so that the sum over a line fits a long.
WORD_BITS = 40


def _entries(text: Column, edits: int, outer: Column, keys_only: bool = False) -> Column:
    """Array of ``key``, ``at``, ``size`` and ``posted`` for the segments of a text and the places where it looks for others', or of the keys.

    A text looks for segments of texts that are shorter by 0 to ``edits`` characters.
    If at most ``i`` edits precede segment ``i`` and at most ``edits - i`` follow it, few places are left
    for it. The segments posted for its own length also find texts of equal length. Entries are null where the text is too short for them.
    """
    entries = []
    for shorter in range(edits + 1):
        length = F.length(text) - shorter
        for i in range(edits + 1):
            begin, end = [F.floor(length * j / (edits + 1)).cast("int") for j in (i, i + 1)]
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                at, size = begin + shift, end - begin
                key = F.xxhash64(outer, F.lit(i), length, F.substr(text, at + 1, size))
                entry = F.struct(key.alias("key"), at.alias("at"), size.alias("size"), F.lit(shorter == 0 and shift == 0).alias("posted"))
                entries.append(F.when((at >= 0) & (length > 0), key if keys_only else entry))
    return F.array(*entries)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance is at most ``edits``, by bit-parallel steps over a band of diagonals.

    Bit ``d`` of mask ``e`` says that the characters of ``b`` read so far turn into as many of ``a``,
    plus ``d - edits``, with at most ``e`` edits. ``a`` and ``b`` must be array columns of characters.
    """
    band, names = range(2 * edits + 1), [f"e{e}" for e in range(edits + 1)]
    either = lambda masks: reduce(lambda x, y: x.bitwiseOR(y), masks)

    def step(state: Column, i: Column) -> Column:
        char = F.get(b, i)
        equal = either(F.when(F.get(a, i + (d - edits)) == char, 1 << d).otherwise(0) for d in band)
        masks: list[Column] = []
        for e, name in enumerate(names):
            mask = state[name].bitwiseAND(equal)
            if e:
                fewer = state[names[e - 1]]
                mask = either([mask, fewer, F.shiftright(fewer, 1), F.shiftleft(masks[-1], 1)])
            masks.append(mask.bitwiseAND(F.lit((1 << len(band)) - 1)))
        return F.struct(*[mask.alias(name) for mask, name in zip(masks, names)])

    start = F.struct(*[F.lit(((1 << (e + 1)) - 1) << edits & ((1 << len(band)) - 1)).alias(name) for e, name in enumerate(names)])
    places = F.when(F.size(b) > 0, F.sequence(F.lit(0), F.size(b) - 1)).otherwise(F.array().cast("array<int>"))
    reached = F.aggregate(places, start, step)[names[-1]]
    apart = F.size(a) - F.size(b)
    return (F.abs(apart) <= edits) & (F.getbit(reached, F.greatest(apart + edits, F.lit(0))) == 1)


def _earliest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``line`` and ``near_first``, the first place of any line with the same keys, where that is before the line's own."""
    rows = cut_lineage(rows)
    firsts = rows.groupBy(*keys).agg(F.min("first").alias("near_first"), F.max("first").alias("last")).where("near_first != last")
    return rows.join(firsts.drop("last"), list(keys)).where("near_first < first").select("line", "near_first")


def _with_marks(rest: Column, key: Column) -> Column:
    """Hashes of a text with a mark in place of each character and with one before each and at the end.

    Two texts within one edit share one of them, and all that share one are within one edit.
    """
    marked = lambda skipped: lambda i: F.xxhash64(key, F.substr(rest, F.lit(1), i), F.substr(rest, i + 1 + skipped))
    places = F.sequence(F.lit(0), F.length(rest))
    return F.array_distinct(F.concat(F.transform(places, marked(0)), F.transform(F.slice(places, 1, F.length(rest)), marked(1))))


def _common_start(a: Column, b: Column) -> Column:
    """How many characters two texts have in common at the start, by steps of half the size each."""
    shorter = F.least(F.length(a), F.length(b))
    agree = lambda at, size: (at + size <= shorter) & (F.substr(a, at + 1, size) == F.substr(b, at + 1, size))
    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(29, -1, -1)]), F.lit(0), lambda at, size: F.when(agree(at, size), at + size).otherwise(at))


def texts_within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance of two texts is at most ``edits``; what they share at either end is left out, as it takes no edits."""

    def without_start(c: Column) -> Column:  # and reversed, so that a second call does the same for the end
        start = _common_start(c["a"], c["b"]) + 1
        return F.struct(F.reverse(F.substr(c["a"], start)).alias("a"), F.reverse(F.substr(c["b"], start)).alias("b"))

    # Columns are bound to variables, so that each step is done once.
    left = F.transform(F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), without_start), without_start)
    if edits == 1:
        left = F.filter(left, lambda c: F.greatest(F.length(c["a"]), F.length(c["b"])) <= 1)
    chars = F.transform(left, lambda c: F.struct(F.split(c["a"], "").alias("a"), F.split(c["b"], "").alias("b")))
    return F.exists(chars, lambda c: within_edits(c["a"], c["b"], edits))


def within_edits_of_earlier(texts: DataFrame, edits: int = 1, dense: int = DENSE_SEGMENT) -> DataFrame:
    """``line`` and ``near_first``, first places of lines within ``edits`` edits that stand before it; the least of them is the earliest there is.

    ``texts`` has ``line``, ``first`` and ``text`` once per line.
    A segment that many lines share says little. For these lines, the rest around it is segmented in turn:
    it is within as many edits. What is short in the end is compared through marks, for a single edit, or in pairs.
    """
    pairs, near = None, []
    rows = texts.select("line", "first", F.lit(0).cast("long").alias("outer"), F.col("text").alias("rest"))
    while True:
        entries = rows.select("line", "first", "rest", F.explode(_entries(F.col("rest"), edits, F.col("outer"))).alias("e")).where("e is not null")
        entries = entries.select("line", "first", "rest", "e.*")
        met = entries.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b"), F.count(F.lit(1)).alias("sharing")).where("a != b")
        rest = F.concat(F.expr("left(rest, at)"), F.lit(GAP), F.expr("substr(rest, at + size + 1)"))
        rows = cut_lineage(entries.join(met.select("key", "sharing"), "key").select("line", "first", "key", "posted", "sharing", rest.alias("rest")))
        many = F.col("sharing") > dense
        short = F.length("rest") <= SHORT_REST
        paired = ~many if edits == 1 else ~many | short
        left = rows.where(paired & F.col("posted")).select("key", F.col("line").alias("a"))
        right = rows.where(paired).select("key", F.col("line").alias("b"), F.col("posted").alias("both"))
        found = left.join(right, "key").where("a != b and (not both or a < b)").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        pairs = found if pairs is None else pairs.unionByName(found)
        if edits == 1:
            marked = rows.where(many & short).select("line", "first", F.explode(_with_marks(F.col("rest"), F.col("key"))).alias("mark"))
            near.append(_earliest(marked, ["mark"]))
        rows = rows.where(many & ~short).select("line", "first", F.col("key").alias("outer"), "rest").distinct()
        if rows.isEmpty():
            break
    sides = [texts.select(F.col("line").alias(x), F.col("first").alias(f"{x}_first"), F.col("text").alias(f"{x}_text")) for x in "ab"]
    both = pairs.distinct().join(sides[0], "a").join(sides[1], "b")
    close = both.where(texts_within_edits(F.col("a_text"), F.col("b_text"), edits))
    near.append(close.select(F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias("line"), F.least("a_first", "b_first").alias("near_first")))
    return reduce(DataFrame.unionByName, near)


def _halves(text: Column, with_others: bool) -> Column:
    """Array of hashes of the first and of the last half of the words; on request structs of ``half`` and ``others``, the rest of the words.

    A line with an even number of words also has halves that are a word shorter, as the line without one of its words has.
    """

    def halves(words: Column) -> Column:
        n = F.size(words)

        def half(size: Column, last: int) -> Column:
            hashed = F.xxhash64(F.lit(last), F.slice(words, n - size + 1 if last else F.lit(1), size))
            return F.struct(hashed.alias("half"), F.slice(words, F.lit(1) if last else size + 1, n - size).alias("others")) if with_others else hashed

        whole, shorter = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
        both = lambda size: F.array(half(size, 0), half(size, 1))
        return F.when(n < MIN_WORDS, F.slice(both(whole), 1, 0)).when(n % 2 == 0, F.concat(both(whole), both(shorter))).otherwise(both(whole))

    # The words are bound to a variable, so that each text is split once.
    return F.flatten(F.transform(F.array(F.split(text, " ")), halves))


def but_for_a_word_of_earlier(texts: DataFrame) -> DataFrame:
    """``line`` and ``near_first``, first places of earlier lines that share a half with it and, in any order, all other words but one of each.

    ``texts`` has ``line``, ``first`` and ``text`` once per line.
    """
    halves = texts.select("line", "first", F.explode(_halves(F.col("text"), True)).alias("h")).select("line", "first", "h.*")
    number = F.transform("others", lambda word: F.xxhash64(word).bitwiseAND(F.lit((1 << WORD_BITS) - 1)))
    halves = cut_lineage(halves.select("line", "first", "half", number.alias("numbers")))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b").select("half")
    halves = halves.join(shared, "half").withColumn("sum", F.aggregate("numbers", F.lit(0).cast("long"), lambda total, n: total + n))
    rests = F.array_distinct(F.concat(F.array("sum"), F.transform("numbers", lambda n: F.col("sum") - n)))
    return _earliest(halves.select("line", "first", "half", F.explode(rests).alias("rest")), ["half", "rest"])


def repeated_lines(
    docs: DataFrame, edits: int = 1, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text", dense: int = DENSE_SEGMENT
) -> DataFrame:
    """``doc_id`` and ``places``, the positions (from 0) of the lines that an earlier line repeats; documents without any are left out.

    A line goes if an equal line, or one within ``edits`` edits, stands earlier, by document id and then by
    position. A line of ``MIN_WORDS`` words or more also goes if an earlier one has the same words but for one that is replaced, added,
    left out or moved; half of the line, at its start or end, must be the same word by word. Lines shorter than ``min_chars`` go only if
    an equal one stands earlier, and empty lines always stay. Null texts have no lines, rows without an id are ignored, and rows
    that repeat an id and its text count as one document.
    """
    split = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("place", "text"))
    split = split.where(F.length("text") > 0)
    lines = split.select("doc_id", "place", F.xxhash64("text").alias("line"), F.hash("text").alias("check"), "text")
    # Only hashes are kept of the lines; of what they meet by, too.
    keys = F.when(F.length("text") >= min_chars, F.concat(_entries(F.col("text"), edits, F.lit(0).cast("long"), keys_only=True), _halves(F.col("text"), False)))
    hashed = cut_lineage(lines.select("doc_id", "place", "line", "check", keys.alias("keys")))
    distinct = cut_lineage(hashed.groupBy("line", "check").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n")))

    keys = hashed.select("line", F.explode("keys").alias("key")).where("key is not null")
    shared = cut_lineage(keys.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b").select("key"))
    wanted = cut_lineage(keys.join(shared, "key").select(F.col("line").alias("wanted")).distinct())
    found = rows_of(lines.select("line", "check", "text"), wanted, F.col("line"), "wanted", F.lit(True))
    texts = found.groupBy("line").agg(F.min(F.struct("check", "text")).alias("one")).select("line", "one.*")
    texts = cut_lineage(texts.join(distinct.select("line", "check", "first"), ["line", "check"]))

    near = within_edits_of_earlier(texts, edits, dense).unionByName(but_for_a_word_of_earlier(texts))
    earliest = near.groupBy("line").agg(F.min("near_first").alias("near_first")).join(texts.select("line", "check"), "line")
    keep = distinct.join(cut_lineage(earliest), ["line", "check"], "left").where("n > 1 or near_first is not null")
    keep = cut_lineage(keep.select("line", "check", F.least("first", "near_first").alias("keep")))
    again = hashed.drop("keys").join(keep, ["line", "check"]).where(F.struct("doc_id", "place") != F.col("keep"))
    return again.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without their repeated lines; all rows and columns stay, as do null texts."""
    places = cut_lineage(repeated_lines(docs, id_col=id_col, text_col=text_col, **options)).select(F.col("doc_id").alias("r_id"), F.col("places").alias("r_places"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("d_id")).join(places.hint("merge"), F.col("d_id") == F.col("r_id"), "left")
    text = F.col("doc").getField(text_col)
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("r_places", i))
    text = F.when(F.col("r_places").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return rows.select(*[text.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns])
