import hashlib
import re

from pyspark.sql import functions as F

from encore.llm.fill_in_middle import fill_in_middle, fill_in_middle_job, restored_text

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def slow(doc_id, text, percent=50):
    """Output text, form, units and the lengths of prefix and middle, one text at a time."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return text, "plain", len(units), None, None
    if h4 % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def odd_rows(texts):
    # Made-up texts with markers, broken markers and white space of other kinds.
    extra = ["a <P> b", "<", "x <P y P> z <S", " wide blank\x85 ", "\x00 nul \x00", " lead", "trail  ", "\n"]
    rows = list(texts.items()) + [(1000 + i, t) for i, t in enumerate(extra * 6)]
    return rows + [(None, "no id at all"), (7, "another text of a known id")] + rows[:3]


def test_equals_a_version_for_one_text(spark, texts):
    from tests.llm.conftest import make_docs
    rows = odd_rows(texts)
    for percent in (50, 100):
        got = fill_in_middle(make_docs(spark, rows), percent=percent).withColumn(
            "restored", restored_text(F.col("output"), F.col("form"))).collect()
        key = lambda r: tuple(map(str, r))
        assert sorted(((r.doc_id, r.output, r.form, r.n, r.prefix_chars, r.middle_chars) for r in got), key=key) == \
            sorted(((i, *slow(i, t, percent)) for i, t in rows), key=key)
        assert sorted(r.restored for r in got) == sorted(t or "" for _, t in rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_job(spark, no_docs, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = fill_in_middle_job(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    for r in got.collect():
        output, form, *_ = slow(r.doc_id, texts[r.doc_id])
        assert (r.form, r.output_sha256, r.restored_sha256) == (form, sha256(output), sha256(texts[r.doc_id] or ""))
    assert fill_in_middle(no_docs).count() == 0
