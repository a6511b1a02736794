import itertools
import random
from collections import defaultdict

import numpy as np

from encore.llm import shards


def test_cuts_reach_the_smallest_capacity():
    for seed in range(200):
        r = random.Random(seed)
        sizes, n = np.array([r.randrange(1, 20) for _ in range(r.randrange(1, 10))]), r.randrange(1, 5)
        largest = lambda cuts: max(sizes[a:b].sum() for a, b in zip((0, *cuts), (*cuts, len(sizes))))
        best = min(map(largest, itertools.combinations_with_replacement(range(len(sizes) + 1), n - 1)))
        assert largest(shards.contiguous_cuts(sizes, n)) == best


def test_slots_have_no_gaps_and_copies_stay_together(docs, no_docs, texts):
    rows = shards.shard_documents(docs.unionAll(docs.limit(5)), 4).collect()
    assert len(rows) == len(texts) + 5
    slots, by_text = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        by_text[texts[r.doc_id] or ""].add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    assert all(len(s) == 1 for s in by_text.values())
    assert shards.shard_documents(no_docs).count() == 0
