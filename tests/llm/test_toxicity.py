import random

from encore.llm import toxicity
from tests.llm.conftest import make_docs


def test_held_out_labels(spark):
    r = random.Random(5)
    common, rude = [f"word{i}" for i in range(300)], ["vile", "nasty", "awful"]
    rows, labels = [(5000, None), (5001, "")], []
    for i in range(1500):
        toxic = int(r.random() < 0.3)
        words = [r.choice(rude if toxic and r.random() < 0.1 else common) for _ in range(60)]
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    labels += [(9999, 1), (3, None)]
    docs, known = make_docs(spark, rows), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    scores = {s.doc_id: s for s in toxicity.toxicity_scores(docs, known).collect()}
    assert scores.keys() == {i for i, _ in rows} and all(0 <= s.score <= 1 for s in scores.values())
    held_out = [(scores[i].predicted, t) for i, t in labels[:1500] if scores[i].held_out]
    assert len(held_out) > 200 and sum(p == t for p, t in held_out) / len(held_out) > 0.95
    none = toxicity.toxicity_scores(docs.limit(3), known.limit(0)).collect()
    assert all(s.predicted == 0 for s in none)
    assert toxicity.toxicity_scores(docs.limit(0), known).count() == 0
