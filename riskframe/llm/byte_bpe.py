"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one token that can end its encoding.
The table of these last tokens grows by looking only at what is appended, so text
can be appended, and text after an edit re-encoded, without starting over.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

from riskframe.llm.joins import limit_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encodings that an encoder remembers; when it has more, it forgets those it has needed only once.
REMEMBERED = 600_000
BLOCK_CHARS = 2_000_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file on the driver; a few hundred kilobytes that travel with the jobs."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes pieces, the matches of the split pattern, with a vocabulary that BPE has learnt by merging."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.halves: dict[int, tuple[int, int] | None] = {}
        # By both ids in one number, which Python's garbage collector needn't visit.
        self.adjacent: dict[int, bool] = {}
        self.recent: tuple[bytes, list[int]] = (b"", [-1])

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens that BPE joins last to make this one; None for a single byte."""
        if token not in self.halves:
            text = self.tokens[token]
            parts = [text[i : i + 1] for i in range(len(text))]
            while len(parts) > 2:
                _, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _can_follow(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens apart.

        Takes back the youngest merge beside the boundary, again and again. If the tokens that then
        meet there make one of a lower rank than the merge taken back, BPE would have joined
        them first.
        """
        left, right, limit, apart = before, token, 1 << 60, True
        while apart:
            apart = self.ranks.get(self.tokens[left] + self.tokens[right], limit) >= limit
            merge = self._last_merge(max(left, right))
            if merge is None:
                break
            if left > right:
                limit, left = left, merge[1]
            else:
                limit, right = right + 1, merge[0]
        self.adjacent[before << 32 | token] = apart
        return apart

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of the piece, from the empty one (-1) on.

        ``known`` is the table of a text that begins alike: the whole table where bytes
        were appended, the part up to an edit where they were changed.
        """
        table = [-1] if known is None else known[: len(piece) + 1]
        ranks, adjacent = self.ranks, self.adjacent
        for end in range(len(table), len(piece) + 1):
            for start in range(end - 1, max(-1, end - self.longest - 1), -1):
                last = piece[start:end]
                if last not in ranks:
                    continue
                token = ranks[last]
                if start:
                    both = table[start] << 32 | token
                    if not (adjacent[both] if both in adjacent else self._can_follow(table[start], token)):
                        continue
                table.append(token)
                break
        return table

    def encode(self, piece: bytes) -> list[int]:
        """Ids of the piece, read backwards from the last token of the whole; starts from what it shares with the piece before."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        before, table = self.recent
        shared = 0
        for old, new in zip(before, piece):
            if old != new:
                break
            shared += 1
        table = self.last_tokens(piece, table[: shared + 1])
        self.recent = piece, table
        end, ids = len(piece), []
        while end:
            token = table[end]
            ids.append(token)
            end -= self.sizes[token]
        ids.reverse()
        return ids


class TextEncoder(dict):
    """Splits and encodes whole texts; as a dictionary, the packed ids of a space and the word after it.

    A piece always begins at a space before a visible character. Texts without other
    spaces are therefore encoded word by word.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.pieces = PrefixEncoder(ranks)
        self.split = regex.compile(SPLIT_PATTERN)
        self.before_space = [" " + chr(c) for c in range(0x3001) if regex.match(r"\s", chr(c))]
        # Packed ids of the pieces that follow others without a space, as punctuation does.
        self.attached: dict[str, bytes] = {}
        # Words and attached pieces that were needed again after the block that they were learnt from.
        self.needed: tuple[set[str], set[str]] = set(), set()

    def forget_rare(self) -> None:
        """Keep only what was needed again since the last call, and none of it if even that is a lot."""
        for known, needed in zip((self, self.attached), self.needed):
            kept = {word: known[word] for word in needed} if len(needed) < REMEMBERED // 3 else {}
            known.clear()
            known.update(kept)
            needed.clear()
        if len(self.pieces.adjacent) >= REMEMBERED:
            self.pieces.adjacent.clear()

    def encode_pieces(self, pieces: list[str]) -> bytes:
        """Ids as packed 32-bit numbers."""
        return array("i", chain.from_iterable(self.pieces.encode(p.encode()) for p in pieces)).tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode new words in alphabetical order, where each shares most of its prefix table with the one before.

        A word that is several pieces is put together from theirs.
        """
        if len(self) + len(self.attached) >= REMEMBERED:
            self.forget_rare()
        new = words.difference(self)
        self.needed[0].update(words.difference(new))
        composed = {word: self.split.findall(" " + word) for word in new if not word.isalpha()}
        new.difference_update(composed)
        following: set[str] = set()
        for pieces in composed.values():
            new.add(pieces[0][1:])
            following.update(pieces[1:])
        encode = self.pieces.encode
        self.needed[0].update(new.intersection(self))
        self.needed[1].update(following.intersection(self.attached))
        for word in sorted(new.difference(self)):
            self[word] = array("i", encode((" " + word).encode())).tobytes()
        for piece in sorted(following.difference(self.attached)):
            self.attached[piece] = self.encode_pieces([piece])
        for word, (first, *others) in composed.items():
            if others:
                self[word] = self[first[1:]] + b"".join(map(self.attached.__getitem__, others))

    def words_of(self, text: str) -> list[str] | None:
        """What stands between the spaces of a text; None if a space is followed by another or ends it."""
        return None if text[-1:] == " " or any(spaces in text for spaces in self.before_space) else text.split(" ")

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, read in blocks of a few megabytes."""
        block, size = [], 0
        for text in chain(texts, [None]):
            if text is None or size >= BLOCK_CHARS:
                self.learn(set(chain.from_iterable(words[1:] for _, words in block if words)))
                for whole, words in block:
                    first, others = (words[0], words[1:]) if words else (whole, [])
                    ids = self.encode_pieces(self.split.findall(first)) + b"".join(map(self.__getitem__, others))
                    yield np.frombuffer(ids, np.int32)
                block, size = [], 0
            if text is not None:
                block.append((text, self.words_of(text)))
                size += len(text)


_kept: list[TextEncoder] = []


def worker_encoder(ranks: dict[bytes, int]) -> TextEncoder:
    """This Python process's encoder, which still knows the common words of earlier tasks; a new one for another vocabulary."""
    if not _kept or _kept[0].pieces.ranks != ranks:
        _kept[:] = [TextEncoder(ranks)]
    return _kept[0]


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of every whole text; null counts as empty, and a column of that name is replaced.

    Repeated rows stay, each with its ids, and an empty table gives an empty one.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(shared.value)
        for texts in batches:
            yield pd.Series(list(encoder.encode_all(text or "" for text in texts)), dtype=object)

    return docs.withColumn(into, ids(F.col(text_col)))


def _decoder(ranks: dict[bytes, int]) -> Callable[[np.ndarray | None], bytes]:
    text_of = {rank: token for token, rank in ranks.items()}.__getitem__
    return lambda ids: b"" if ids is None else b"".join(map(text_of, ids.tolist()))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null counts as no ids. Unknown ids are an error."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode_ids = _decoder(shared.value)
        for batch in batches:
            yield pd.Series([decode_ids(ids) for ids in batch], dtype=object)

    return tokens.withColumn(into, decoded(F.col(ids_col)))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", into: str = "tokens") -> DataFrame:
    """Add a struct of the token ids of every whole text and of the bytes ``decoded`` from them, in one pass over the texts."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("ids array<int>, decoded binary")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decode_ids = worker_encoder(shared.value), _decoder(shared.value)
        for texts in batches:
            ids = list(encoder.encode_all(text or "" for text in texts))
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(decode_ids, ids), dtype=object)})

    return docs.withColumn(into, tokens(F.col(text_col)))
