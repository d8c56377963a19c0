"""What the text operators share: mapping rows in tasks, word splitting, hashing.

Texts are mostly handled as UTF-8 bytes: lower-casing then touches A-Z only,
and splitting and translating run at memory speed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)


class BoundedCache(dict):
    """A memo of make(key) that starts afresh once it holds `limit` keys.

    Keys longer than `longest` are computed each time, so that a few giant
    words cannot fill a worker's memory. Keys used since the last fresh start
    are carried over once, so frequent ones stay.
    """

    def __init__(self, make: Callable, limit: int = 200_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest, self.older = make, limit, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def scan_texts(
    frame: DataFrame, keys: list[str], text: str, added: str, reader: Callable, kind: str = "string"
) -> DataFrame:
    """One row per row of `frame`: its keys, then the columns `added` (a DDL list).

    reader() is called once per task and returns a function from one text
    (str, or bytes if kind is "binary"; None for null) to a tuple of values.
    Rows stream through in Arrow batches; nothing is gathered.
    """
    rows = frame.select(*keys, F.col(text).cast("string").cast(kind).alias("_text"))
    schema = T.StructType(rows.schema.fields[:-1] + T.StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, into = reader(), to_arrow_schema(schema)
        types = into.types[len(keys) :]
        for batch in batches:
            texts = batch.column(len(keys))
            found = [read(x.as_py()) for x in texts]
            columns = zip(*found) if found else [[] for _ in types]
            made = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], *made], names=into.names)

    return rows.mapInArrow(run, schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by their first `keys` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        new = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        bounds = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def word_hashes() -> BoundedCache:
    """Word (bytes) to its 64-bit hash, equal on every worker."""
    return BoundedCache(xxhash.xxh64_intdigest)


def hash_words(words: list[bytes], cache: BoundedCache) -> np.ndarray:
    return np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` consecutive words."""
    n = len(hashes) - width + 1
    run = hashes[:n].copy()
    for k in range(1, width):
        run = mix(run + STEP) + hashes[k : k + n]
    return mix(run)
