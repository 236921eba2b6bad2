"""An encoder that forgets rare words, and is kept between tasks, gives the ids of a fresh one; the words are made up for the test."""

import random

from riskframe.llm import byte_bpe


def test_forgetting_changes_no_ids(monkeypatch):
    ranks = {bytes([i]): i for i in range(256)} | {b"an": 256, b" b": 257, b" ban": 258, b"ana": 259, b"..": 260}
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("ban") for _ in range(rng.randrange(1, 6))) + rng.choice(["", "", ".", "..na", "\nb"])
    texts = [" ".join(word() for _ in range(rng.randrange(40))) for _ in range(300)] + ["", " ", "ban  ban ", "é" * 50]
    expected = [ids.tolist() for ids in byte_bpe.TextEncoder(ranks).encode_all(texts)]

    monkeypatch.setattr(byte_bpe, "REMEMBERED", 60)
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 200)
    first = byte_bpe.worker_encoder(ranks)
    for _ in range(2):
        encoder = byte_bpe.worker_encoder(dict(ranks))
        assert encoder is first
        assert [ids.tolist() for ids in encoder.encode_all(texts)] == expected
    assert byte_bpe.worker_encoder({b"a": 0}) is not first
