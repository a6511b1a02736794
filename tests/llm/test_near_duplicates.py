import random

from encore.llm import near_duplicates
from encore.llm.components import connected_components
from tests.llm.conftest import make_docs


def groups(rows, words, percent):
    """Components found by comparing all pairs."""
    def shingles(text):
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (102, 101), (200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(51)] + [(i, 100) for i in (100, 101, 102)]


def test_groups_equal_a_comparison_of_all_pairs(docs, no_docs, texts):
    for words, percent in ((3, 85), (5, 80)):
        rows = near_duplicates.near_duplicates(docs, words, percent).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == groups(list(texts.items()), words, percent)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 20)
    r = random.Random(3)
    base = [f"w{r.randrange(10 ** 6)}" for _ in range(300)]
    rows = []
    for i in range(150):
        words = list(base)
        words[r.randrange(300)] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(make_docs(spark, rows), 3, 85).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_pairs_in_a_large_group_of_look_alikes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 20)
    r = random.Random(4)
    base, rows = [f"w{i}" for i in range(300)], []

    def changed(words, n):
        words = list(words)
        for at in r.sample(range(len(words)), n):
            words[at] = f"new{r.randrange(10 ** 9)}"
        return words

    for i in range(100):
        # Texts of one template are below the threshold, each pair of copies is above it.
        own = changed(base, 14)
        rows += [(i, " ".join(own)), (1000 + i, " ".join(changed(own, 4)))]
    found = near_duplicates.near_duplicates(make_docs(spark, rows), 3, 85).collect()
    expected = groups(rows, 3, 85)
    assert sum(kept for _, _, kept in expected.values()) == 100
    assert {row.doc_id: tuple(row)[1:] for row in found} == expected
