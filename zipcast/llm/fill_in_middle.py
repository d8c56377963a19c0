"""Documents turned into fill-in-the-middle examples.

A text is cut into units (a word with the white space before it) and into
prefix, middle and suffix between units. Every step runs on whole Arrow
columns: units become list arrays, their ordinals within the text tell their
role, and the units of each role are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINELS = "<[PSM]>"
UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
CUT = b"\xff"  # occurs in no UTF-8 text
CHUNK_BYTES = 16_000_000


def draw(key: str, seed: int, number: int) -> Column:
    """The given one of eight unsigned 32-bit integers drawn for a key: equal on every run and machine."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def join_units(units: pa.Array, chosen: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The chosen units joined per text, given how many each text has of them."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), units.filter(pa.array(chosen))), b"")


def cut_units(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix.

    The cuts are two drawn numbers, modulo the number of places to cut at.
    """
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\1" + CUT)
    lists = pc.split_pattern(marked, CUT)  # ends with an empty unit each
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    places = pc.list_value_length(lists).to_numpy()
    ordinals = np.arange(len(units)) - (np.cumsum(places) - places)[parents]
    start, end = np.minimum(first % places, second % places), np.maximum(first % places, second % places)
    before, after = ordinals < start[parents], ordinals >= end[parents]
    roles = [(before, start), (~before & ~after, end - start), (after, places - end)]
    return places - 1, [join_units(units, *role) for role in roles]


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made from."""
    parts = F.split(F.col(output), SENTINELS, -1)
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def fill_in_middle(
    documents: DataFrame,
    percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each whole text as a plain or a fill-in-the-middle example.

    Returns key, n (units), form, prefix_chars, middle_chars and output. About
    `percent` of 100 texts are reordered, `spm_percent` of 100 of them with the
    suffix first (spm: suffix, prefix, middle), the others with the prefix first
    (psm: prefix, suffix, middle), each part after its sentinel. The draw depends
    on the seed and the key only, so repeated rows give the same. Empty texts
    (null counts as one) and those that hold a sentinel stay plain, with null
    prefix_chars and middle_chars. Other columns are ignored.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    plain = (whole == "") | whole.rlike(SENTINELS) | (draw(key, seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(key, seed, 3) % 100 < spm_percent, "spm").otherwise("psm")
    rows = documents.select(
        key, form.alias("form"), draw(key, seed, 0).alias("first"), draw(key, seed, 1).alias("second"),
        whole.cast("binary").alias("text"))
    added = "n long, form string, prefix_chars long, middle_chars long, output binary"
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        into = to_arrow_schema(schema)
        p, s, m = (pa.scalar(x.encode()) for x in (PREFIX, SUFFIX, MIDDLE))
        none = pa.scalar(None, pa.int64())
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // CHUNK_BYTES
            starts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist()] if batch.num_rows else []
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(start, end - start)
                n, (prefix, middle, suffix) = cut_units(
                    part["text"], part["first"].to_numpy(), part["second"].to_numpy())
                glue = lambda *parts: pc.binary_join_element_wise(*parts, b"")
                is_plain, is_psm = pc.equal(part["form"], "plain"), pc.equal(part["form"], "psm")
                moved = pc.if_else(is_psm, glue(p, prefix, s, suffix, m, middle), glue(s, suffix, p, prefix, m, middle))
                lengths = [pc.if_else(is_plain, none, pc.utf8_length(x.cast(pa.string())).cast(pa.int64()))
                           for x in (prefix, middle)]
                output = pc.if_else(is_plain, part["text"], moved)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), part["form"], *lengths, output], names=into.names)

    return rows.mapInArrow(run, schema).withColumn("output", F.col("output").cast("string"))
