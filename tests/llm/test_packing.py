import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import packing
from encore.llm.byte_bpe import codec, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_bins_are_first_fit():
    for seed in range(100):
        r = random.Random(seed)
        bins, held = packing.Bins(20), []
        for _ in range(r.randrange(60)):
            size = r.randrange(1, 21)
            first = next((i for i, h in enumerate(held) if h + size <= 20), len(held))
            held += [0] * (first == len(held))
            assert bins.add(size) == (first, held[first])
            held[first] += size


def test_ids_are_those_of_the_tokenizer(tokenizer, texts):
    encoder = codec(read_ranks())
    odd = ["a  \n  b\x1c c\x85　 d's <|endoftext|> e ", "x" * 500, " " * 300, "\n \n word " * 40]
    every = [t or "" for t in texts.values()] + odd
    every += [f"{chr(c)}a{chr(c)}{chr(c)} 1{chr(c)}' {chr(c)}" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    for text in every:
        ids = packing.token_ids(encoder, text, packing.SPECIAL).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def check(rows, texts, tokenizer, capacity):
    """Each id of each document lies in one piece, and the pieces of a sequence follow each other."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, parts in pieces.items():
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_job(spark, docs, no_docs, texts, tokenizer, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.packing_job(spark, str(tmp_path))
    assert rows.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rows = rows.collect()
    used = check(rows, texts, tokenizer, 1024)
    assert used <= sum(r.length for r in rows) // 1024 + 2
    assert packing.pack_pieces(packing.cut_documents(no_docs, read_ranks()), 1).count() == 0


def test_groups_and_odd_rows(spark, docs):
    """Rows without an id, repeated rows and columns that clash; each group is packed alone."""
    odd = docs.unionAll(docs.limit(3)).unionAll(docs.selectExpr("null", *(f"`{c}`" for c in docs.columns[1:])))
    pieces = packing.cut_documents(odd, read_ranks(), capacity=64).selectExpr(
        "*", "1 as sequence_id", "'x' as `group`", "map('a', 1) as size", "2 as row")
    packed = packing.pack_pieces(pieces, 5, capacity=64)
    assert packed.columns == ["doc_id", "start", "length", "token_ids", "doc_tokens", "group", "size", "row",
                              "sequence_id", "offset"]
    rows, sequences = packed.collect(), defaultdict(list)
    assert sorted(map(str, (r[:5] for r in rows))) == sorted(str(r[:5]) for r in pieces.collect())
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(sum(n for _, n in s) <= 64 and len({o for o, _ in s}) == len(s) for s in sequences.values())
    assert len({s >> 32 for s in sequences}) == 5
