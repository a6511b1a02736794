import random

import numpy as np

from encore.llm import byte_bpe


def test_trees_encode_like_the_whole_text():
    codec = byte_bpe.codec(byte_bpe.read_ranks())
    parts = [" ", "  ", "\n", "a", "the", "é", "'s", "12", "!", "\x1c", " ", "漢", "don", "'", "\r\n"]
    for seed in range(1000):
        r = random.Random(seed)
        text = "".join(r.choice(parts) for _ in range(r.randrange(60)))
        whole = codec.encode(text, leaf=10 ** 9)
        assert codec.encode(text, leaf=r.randrange(1, 9)).tolist() == whole.tolist()
        assert codec.decode(whole, leaf=r.randrange(1, 9)).decode() == text


def test_round_trip(docs, no_docs, texts):
    ranks = byte_bpe.read_ranks()
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in texts.items()}
    assert all(len(np.frombuffer(r.token_ids, "<u4")) <= len(r.decoded) for r in rows)
    assert byte_bpe.encode_texts(no_docs, ranks).count() == 0
