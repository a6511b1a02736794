import re

from encore.llm import repeated_passages


def test_cover_holds_every_difference():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removal_equals_a_scan_of_all_strings(docs, no_docs, texts):
    rows, seen = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}, set()
    assert rows.keys() == texts.keys()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        r = rows[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (
            len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept), i
    assert repeated_passages.remove_repeated(no_docs).count() == 0
