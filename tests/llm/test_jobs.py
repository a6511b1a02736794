"""Every text job and the corpus pipeline on a small folder of tables, and on empty ones."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from encore.llm import (byte_bpe, decontamination, near_duplicates, repeated_passages, repetition, secret_scan, shards,
                        token_counts, toxicity, warc)
from tests.llm.conftest import make_docs

WORD = re.compile("[^\x20\x09-\x0D]+")
# Credentials made up for the test.
SECRETS = ['My "API_key": "abc123/+x" and token=short, AKIA' + "Z9" * 8 + " " + "0af3" * 7,
           "passwd = 12345\npassword:é1234567"]
COLUMNS = {
    toxicity.toxicity_job: "doc_id bigint, held_out boolean, score double, predicted int",
    repetition.repetition_job: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                               "n_repeat_words bigint, base_failed boolean, kept boolean",
    token_counts.token_count_job: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    near_duplicates.near_duplicate_job: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    shards.sharding_job: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
                         "grown_shard int",
    warc.warc_job: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    secret_scan.secret_scan_job: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
                                 "spans string",
    byte_bpe.byte_bpe_job: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    repeated_passages.repeated_passage_job: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                            "kept_sha256 string",
}


def save(spark, folder, rows, item):
    docs = make_docs(spark, rows).selectExpr("doc_id", "text", "'en' as lang", "'web' as source",
                                             "length(text) as n_chars")
    tables = {
        "documents": docs, "benchmark": spark.createDataFrame([(1, item)] if item else [], "item_id bigint, text string"),
        "pages": docs.selectExpr("doc_id as page_id", "concat('http://a.example/', doc_id) as url", "text as html"),
        "labels": docs.selectExpr("doc_id", "1 as quality", "cast(doc_id % 2 as int) as toxic")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rows(texts):
    long = texts[15].split()
    extra = [*SECRETS, "# a *b* c\nx\n\n x\nx\n# a *b* c\n" * 2, " ".join(long[500:700]) + f" token={'q' * 20} "
             + " ".join(long[700:800])]
    return dict(texts) | {1000 + i: text for i, text in enumerate(extra)}


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    return save(spark, tmp_path_factory.mktemp("texts"), rows.items(), " ".join(rows[6].split()[20:90]))


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return save(spark, tmp_path_factory.mktemp("no-texts"), [], None)


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns_and_rows(spark, folder, empty_folder, rows, job):
    got = job(spark, folder)
    types = {f.name: f.dataType.simpleString() for f in got.schema.fields}
    wanted = dict(c.split(" ") for c in COLUMNS[job].split(", "))
    assert wanted.items() <= types.items()
    assert sorted(r[0] for r in got.collect()) == sorted(rows)
    assert job(spark, empty_folder).count() == 0


def test_base_counts_of_the_quality_rules(spark, folder, rows):
    for r in repetition.repetition_job(spark, folder).collect():
        text = rows[r.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_pattern_matches_of_the_secret_scan(spark, folder, rows):
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                        r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    total = Counter()
    for r in secret_scan.secret_scan_job(spark, folder).collect():
        text = rows[r.doc_id] or ""
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(kind for _, _, kind, _ in found)
        total += kinds
        digest = hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (
            kinds["assign"], kinds["access"], kinds["hex"], digest)
    assert total == {"assign": 2, "access": 1, "hex": 1}


def test_decontamination_job(spark, folder, empty_folder):
    found = {r.doc_id for r in decontamination.decontamination_job(spark, folder).collect()}
    assert {6, 7} <= found and not found & {15, 100, 101, 102}
    assert decontamination.decontamination_job(spark, empty_folder).count() == 0


def test_pipeline(spark, folder, empty_folder, rows):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # Short and repetitive texts go, as do near copies (7, 8 and 9) and the texts that hold the benchmark item.
    assert not got.keys() & {0, 1, 2, 3, 4, 12, 13, 14, 6, 7, 8, 9} and {10, 11, 15, 1003} <= got.keys()
    decoded = byte_bpe.codec(byte_bpe.read_ranks()).decode
    text = decoded(np.frombuffer(got[1003].token_ids, "<u4")).decode()
    assert text == rows[1003].replace(f"token={'q' * 20}", secret_scan.MASK) and got[1003].n_chars == len(text)
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
