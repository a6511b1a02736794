"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut into units of a word with the white space before it.  Two random
cuts give a prefix, a middle and a suffix, which are put in an order that shows
both sides first, each part behind a marker.  Cuts and order follow from a
digest of a seed and the document's id, so every run gives the same result.

The work on a batch is a chain of Arrow functions: texts are split into lists
of units, the lists are flattened beside the row of each unit, units are picked
by their place in the row, and each part is joined to one string again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import text_arrays as ta
from encore.llm.arrow_jobs import map_arrow
from encore.tables import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARKER = "<[PSM]>"
# A unit ends where white space follows other text.
UNIT_END = r"([^\x20\x09-\x0D])([\x20\x09-\x0D])"
# A byte that UTF-8 never uses, so that it can't stand in a text.
BORDER = b"\xff"
DRAWS = 4


def _remainder(values: pa.Array, divisors: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisors), divisors))


def _units(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The units of each text as a list, and how many they are; an empty text has none."""
    marked = pc.replace_substring_regex(texts, UNIT_END, b"\\1" + BORDER + b"\\2")
    lists = pc.split_pattern(marked, BORDER)
    counts = pc.if_else(pc.equal(pc.binary_length(texts), 0), 0, pc.list_value_length(lists))
    return lists, pc.cast(counts, pa.int64())


def _part(units: pa.Array, wanted: pa.Array, counts: pa.Array) -> pa.Array:
    """The wanted units joined to a text for each row, of which row i has counts[i]."""
    ends = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(counts)])
    lists = pa.ListArray.from_arrays(pc.cast(ends, pa.int32()), units.filter(wanted))
    return pc.cast(pc.binary_join(lists, pa.scalar(b"", units.type)), pa.large_string())


def rearrange(texts: pa.Array, draws: list[pa.Array], percent: int, suffix_first_percent: int) -> dict[str, pa.Array]:
    """Output text, form, number of units and the parts' lengths for texts and four random numbers each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists, counts = _units(texts.cast(pa.large_binary()))
    first, second = (_remainder(d, pc.add(counts, 1)) for d in draws[:2])
    start, end = pc.min_element_wise(first, second), pc.max_element_wise(first, second)

    row = pc.list_parent_indices(lists)
    units = pc.list_flatten(lists)
    before = pc.subtract(pc.cumulative_sum(pc.list_value_length(lists)), pc.list_value_length(lists))
    place = pc.subtract(pa.array(range(len(units)), pa.int64()), pc.take(pc.cast(before, pa.int64()), row))
    in_prefix = pc.less(place, pc.take(start, row))
    in_suffix = pc.and_(pc.greater_equal(place, pc.take(end, row)), pc.less(place, pc.take(counts, row)))
    prefix = _part(units, in_prefix, start)
    middle = _part(units, pc.and_(pc.invert(in_prefix), pc.less(place, pc.take(end, row))), pc.subtract(end, start))
    suffix = _part(units, in_suffix, pc.subtract(counts, end))

    plain = pc.or_(pc.or_(pc.equal(counts, 0), pc.match_substring_regex(texts, ANY_MARKER)),
                   pc.greater_equal(_remainder(draws[2], 100), percent))
    suffix_first = pc.less(_remainder(draws[3], 100), suffix_first_percent)
    join = lambda *parts: pc.binary_join_element_wise(*(pc.cast(p, pa.large_string()) if isinstance(p, pa.Array)
                                                        else pa.scalar(p, pa.large_string()) for p in parts),
                                                      pa.scalar("", pa.large_string()))
    output = pc.if_else(suffix_first, join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                        join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    hidden = lambda values: pc.if_else(plain, pa.scalar(None, pa.int64()), pc.cast(values, pa.int64()))
    return {"output": pc.if_else(plain, texts, output),
            "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")), "n": counts,
            "prefix_chars": hidden(pc.utf8_length(prefix)), "middle_chars": hidden(pc.utf8_length(middle))}


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One row per input row: its id, ``output`` text, ``form``, units ``n``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the documents are rearranged, of these ``suffix_first_percent``
    as suffix, prefix, middle (form ``spm``) and the others as prefix, suffix,
    middle (``psm``).  The rest stay as they are (``plain``), as do empty texts
    and texts that contain a marker; these have no parts' lengths.  A NULL text
    counts as empty, a NULL id as an empty id.  Repeated rows give equal rows,
    other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}")
    columns = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"),
                          *(draw(i) for i in range(DRAWS)))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in ta.runs(batches, "text"):
            new = rearrange(part.column("text"), [part.column(f"draw{i}") for i in range(DRAWS)],
                            percent, suffix_first_percent)
            new["output"] = new["output"].cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id"), *new.values()], ["id", *new])

    schema = (f"id {columns.schema['id'].dataType.simpleString()}, output string, form string, n bigint, "
              "prefix_chars bigint, middle_chars bigint")
    return map_arrow(columns, arrange, schema).withColumnRenamed("id", id_col)


def restored_text(output: F.Column, form: F.Column) -> F.Column:
    """The original text of an output of the given form."""
    parts = F.split(output, ANY_MARKER, -1)
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return (F.when(form == "plain", output).when(form == "spm", F.concat(second, middle, first))
            .otherwise(F.concat(first, middle, second)))


def fill_in_middle_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents rearranged: form, parts' lengths and digests of the output and of the text restored from it."""
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(load(spark, source_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("output")).alias("output_sha256"),
        sha256(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
