from encore.llm import decontamination
from tests.llm.conftest import make_docs


def test_items_are_found_inside_documents(spark, docs, no_docs, texts):
    passage = texts[11].split("\n")[1]
    words = passage.split()
    items = spark.createDataFrame(
        [(1, passage), (2, " ".join(words[5:20]).title() + "!"), (3, " ".join(words[:8] + ["other"] * 12)), (4, None),
         (5, ""), (6, "two, words"), (7, " ".join(words[:30] + ["new"] + words[30:]))], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_contamination(docs, items).collect()}
    holders = (10, 11, 12, 15)
    assert found.keys() == {(d, i) for d in holders for i in (1, 2, 7)} | {(4, 6)}
    assert found[10, 1] == 1 and 0.8 <= found[10, 7] < 1
    assert decontamination.find_contamination(no_docs, items).count() == 0
    assert decontamination.find_contamination(docs, items.limit(0)).count() == 0


def test_unchanged_runs_fill_a_section(spark):
    lengths = spark.range(1, 200).select(
        "id", decontamination.section_length(decontamination.F.col("id"), 5, 0.8).alias("length")).collect()
    assert [r.length for r in lengths] == sorted(r.length for r in lengths)
    assert lengths[0].length == 1 and lengths[-1].length == 4
