import random
import re
from collections import Counter

import pytest

from encore.llm import spelling
from encore.session import run_folder
from tests.llm.conftest import make_docs


def near(a, b):
    """Whether exactly one inserted, deleted or replaced letter parts two words."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow(texts, min_letters=5, min_count=3):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    found, forms = {}, {}
    for w, n in counts.items():
        close = sorted((-counts[x], x) for x in counts if near(w, x))
        form = close[0] if close and -close[0][0] >= 2 * n else None
        forms[w] = form and form[1]
        found[w] = [n, len(close), form and -form[0]]
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, *found[w])
    return found


def made_up_texts(seed, letters, words=70):
    """Invented words with variants one or more letters apart, with skewed counts."""
    r = random.Random(seed)
    pool = []
    for _ in range(words):
        word = "".join(r.choice(letters) for _ in range(r.randrange(4, 12)))
        for _ in range(r.randrange(1, 7)):
            pool.append(word)
            at, kind = r.randrange(len(word) + 1), r.randrange(3)
            word = word[:at] + (r.choice(letters) if kind else "") + word[at + (kind < 2):]
    return [" ".join(r.choices(pool, [1 / (i + 1) for i in range(len(pool))], k=1500)) for _ in range(3)]


@pytest.mark.parametrize("letters", ["ab", "abcdeÀß×ÿZ"])
def test_equals_a_comparison_of_all_words(spark, letters):
    texts = made_up_texts(1, letters) + [None, "", "été12naïve,naïve;naïve Naïve NAÏVE", "x" * 3000]
    docs = make_docs(spark, list(enumerate(texts)) + [(1, texts[1]), (None, texts[2])])
    rows = spelling.spelling_variants(docs).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(rows) == len(got) > 50 and got == slow(texts + [texts[1], texts[2]])


def test_near_words_always_share_a_key():
    r = random.Random(3)
    letters = "abc"
    order = {a + b: i for i, (a, b) in enumerate(r.sample([(a, b) for a in letters for b in letters], 9))}

    def keys(word, pivots):
        places, last = spelling.prefix_places(word, order)
        places = spelling.pivot_places(word, places, order) if pivots else places
        return {k for p in places for k in spelling.meeting_keys(word, p)}, last

    for _ in range(20_000):
        a = "".join(r.choice(letters) for _ in range(r.randrange(4, 10)))
        at, kind = r.randrange(len(a) + 1), r.randrange(3)
        b = a[:at] + (r.choice(letters) if kind else "") + a[at + (kind < 2):]
        if len(b) >= 4 and a != b:
            # The word whose prefix ends first in the order is found by its pivots.
            first, second = sorted((a, b), key=lambda w: keys(w, False)[1])
            assert keys(first, True)[0] & keys(second, False)[0]


def test_no_words(no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0


def test_postings_are_not_broadcast(spark):
    folder = run_folder(spark, "test-words")
    # Words made up for the test; as a small file they would qualify for a broadcast.
    spark.createDataFrame([("stone", 9), ("stones", 3), ("stony", 3)], "word string, n bigint").write.parquet(
        f"{folder}/words")
    pairs = spelling.near_words(spark.read.parquet(f"{folder}/words"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.a, r.b) for r in pairs.collect()) == [("stone", "stones"), ("stone", "stony")]
