import random
import re

import numpy as np

from encore.llm import repetition
from encore.llm.text_arrays import mix


def slow_longest(words):
    def common(i, j):
        k = 0
        while i + k < len(words) and j + k < len(words) and words[i + k] == words[j + k]:
            k += 1
        return k
    return [max((common(i, j) for j in range(len(words)) if j != i), default=0) for i in range(len(words))]


def test_longest_repeats_equal_a_comparison_of_all_suffixes():
    for seed in range(100):
        r = random.Random(seed)
        texts = [[r.randrange(3) for _ in range(r.randrange(25))] for _ in range(4)]
        first = np.cumsum([0] + [len(t) for t in texts])
        words = mix(np.array(sum(texts, []), np.uint64) + np.uint64(1))
        assert repetition.longest_repeats(words, first).tolist() == sum(map(slow_longest, texts), [])


def test_report(docs, no_docs, texts):
    rows = {r.doc_id: r for r in repetition.repetition_report(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
    assert rows[6].kept and rows[15].kept
    assert not rows[12].kept and rows[12].n_covered == 300 and rows[12].longest_repeat == 240
    assert not rows[0].kept and rows[0].base_failed
    assert repetition.repetition_report(no_docs).count() == 0
    assert {r.doc_id for r in repetition.drop_repetitive(docs).collect()} == {i for i in rows if rows[i].kept}
