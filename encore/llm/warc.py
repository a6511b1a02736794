"""Web archives of individually compressed records with a shared dictionary.

Each task packs its records into archives of bounded size.  An archive starts
with a skippable frame that holds a Zstandard dictionary built from its own
records; every record after it is a frame of its own, so readers can seek to
one.  Pages whose payload was archived before become revisit records, which
refer to the first instead of repeating it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.arrow_jobs import map_arrow
from encore.session import run_folder
from encore.tables import load

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 32 << 20
LEVEL = 3
RECORD_NAME = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _location(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a shared folder; a bare or ``file:`` path is one that all machines mount."""
    if uri.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return (pa.fs.FileSystem.from_uri(uri) if "://" in uri else (pa.fs.LocalFileSystem(), uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, url: str, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """One archive record; a revisit keeps the payload's digest and length but not its bytes."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_NAME}{page_id}>", f"WARC-Date: {written}",
            f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{RECORD_NAME}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def pack(records: list[bytes]) -> bytes:
    """An archive of the records; without a dictionary if they are too few or too alike to build one."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=256, d=8)
    except zstandard.ZstdError:
        dictionary, head = None, b""
    else:
        raw = dictionary.as_bytes()
        head = struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    return head + b"".join(map(compressor.compress, records))


def unpack(archive: bytes, chunk: int = 1 << 14) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    dictionary, at = None, 0
    if archive[:4] == struct.pack("<I", DICTIONARY_FRAME):
        at = 8 + struct.unpack_from("<I", archive, 4)[0]
        dictionary = zstandard.ZstdCompressionDict(archive[8:at])
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(archive):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(archive[at:at + chunk]))
            at += chunk
        at = min(at, len(archive)) - len(frame.unused_data)
        yield b"".join(parts)


def parse(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Header fields, HTTP header fields and payload of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def payload_facts(fields: dict[str, str], http: dict[str, str], payload: bytes) -> tuple[int, str]:
    """Length and digest of a record's payload, measured if it is there; a damaged one is an error."""
    named = int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] != "response":
        return named
    measured = len(payload), payload_digest(payload)
    if measured != named:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged: {measured} instead of {named}")
    return measured


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", written: datetime.datetime | None = None) -> DataFrame:
    """Archive every row and return the archives' paths and record counts, themselves stored in ``folder``.

    Of rows with equal payloads the one with the smallest id is stored in
    full; the others revisit it.  NULL payloads and addresses count as empty;
    other columns are ignored.  An archive counts only once its task has
    succeeded, so files of failed attempts are never read.
    """
    spark, stamp = pages.sparkSession, (written or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    # Only digests that repeat are joined; AQE splits the rows of one that is very common.
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    linked = rows.join(first, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload",
        F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _location(folder)

        def flush(records: list[bytes]) -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{path}/{name}") as out:
                out.write(pack(records))
            return pa.RecordBatch.from_pydict({"name": [name], "records": pa.array([len(records)], pa.int64())})

        records, size = [], 0
        for batch in batches:
            for page_id, url, text, refers_to in zip(*batch.columns):
                records.append(record(str(page_id.as_py()), url.as_py() or "", text.as_py().encode(),
                                      refers_to.as_py(), stamp))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush(records)
                    records, size = [], 0
        if records:
            yield flush(records)

    files, path = _location(folder)
    files.create_dir(path)
    map_arrow(linked, write, "name string, records bigint").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """All records of the listed archives.

    Columns: page_id, url, payload (NULL for revisits), payload_bytes,
    payload_digest, record_type and refers_to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _location(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with files.open_input_stream(f"{path}/{name}") as source:
                    archive = source.read()
                rows, size = [], 0
                for fields, http, payload in map(parse, unpack(archive)):
                    full = fields["WARC-Type"] == "response"
                    rows.append((named(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], payload if full else None,
                                 *payload_facts(fields, http, payload),
                                 fields["WARC-Type"], named(fields.get("WARC-Refers-To"))))
                    size += len(payload)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)

    named = lambda name: name and name[len(RECORD_NAME) + 1:-1]
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string()]
    spread = manifest.select("name").repartition(max(1, manifest.count()))
    found = map_arrow(spread, read, "page_id string, url string, payload binary, payload_bytes bigint, "
                                    "payload_digest string, record_type string, refers_to string")
    return found.withColumn("page_id", F.expr(f"try_cast(page_id as {id_type})")).withColumn(
        "refers_to", F.expr(f"try_cast(refers_to as {id_type})"))


def warc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    pages, folder = load(spark, source_dir, "pages"), run_folder(spark, "warc")
    manifest = write_archives(pages, folder)
    return read_archives(manifest, folder, pages.schema["page_id"].dataType.simpleString()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
