"""Near-duplicate documents: SuperMinHash, banding, exact verification, union-find.

1. Each text becomes the set of its word shingles. Texts with equal sets form one
   class, which its smallest id stands for from here on.
2. SuperMinHash gives every element one permutation of ranks for all positions of
   the signature. The ranks are negatively correlated, which lowers the variance,
   and once every position is filled no later rank can change it, so it stops.
3. Bands of the signature are bucket keys. Within a bucket, texts whose sketches
   differ in few bits are chained, not paired, so its output stays linear.
4. Chained texts form candidate clusters. Each text goes to its cluster once, and
   links are confirmed there on full shingle sets.
5. The links' connected components are the groups of near copies.

No task holds an unbounded bucket or cluster: large ones are dealt into blocks,
and each pair of blocks is searched by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcast.llm.graph import components, stored
from zipcast.llm.words import BoundedCache, hash_runs, hash_words, mix, scan_texts, sorted_groups, word_hashes

POSITIONS = 256
BAND_ROWS = 6
BANDS = POSITIONS // BAND_ROWS
BUCKET_BLOCK = 4096  # texts of one bucket in a block
CLUSTER_BLOCK = 2_000_000  # shingles of one cluster in a block
CLUSTER_TEXTS = 20_000  # texts of one cluster in a block
FULL = np.iinfo(np.uint64).max


def shingles(text: bytes | None, width: int, hashes: BoundedCache) -> np.ndarray:
    """Sorted distinct hashes of the runs of `width` words; all words as one run if fewer."""
    words = hash_words((text or b"").lower().split(), hashes)
    return np.unique(hash_runs(words, min(width, len(words)))) if len(words) else words


def super_min_hash(elements: np.ndarray) -> np.ndarray:
    """The signature of a set of 64-bit hashes, as rank (high half) and fraction.

    An element has rank j at position (first + j * step) mod POSITIONS; an odd
    step makes that a permutation.
    """
    signature = np.full(POSITIONS, FULL)
    seeds = mix(elements)
    first, step = seeds, (seeds >> np.uint64(32)) | np.uint64(1)
    at_once = max(1, 2048 // len(elements))
    for start in range(0, POSITIONS, at_once):
        ranks = np.arange(start, min(POSITIONS, start + at_once), dtype=np.uint64)[:, None]
        positions = (first + ranks * step) & np.uint64(POSITIONS - 1)
        fractions = mix(elements + (ranks << np.uint64(40)) + ranks) >> np.uint64(32)
        np.minimum.at(signature, positions.ravel().astype(np.intp), ((ranks << np.uint64(32)) | fractions).ravel())
        if signature.max() >> np.uint64(32) < start + len(ranks):
            break
    return signature


def sketch_texts(documents: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """key, n_shingles, class_key (equal for equal sets; null without words), bands, bits."""

    def reader():
        hashes = word_hashes()

        def read(value: bytes | None) -> tuple:
            found = shingles(value, width, hashes)
            if not len(found):
                return 0, None, [], []
            signature = super_min_hash(found)
            rows = signature[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
            bands = np.arange(BANDS, dtype=np.uint64)
            for column in rows.T:
                bands = mix(bands + column)
            bits = np.packbits((signature & np.uint64(1)).astype(np.uint8))
            return len(found), xxhash.xxh128_digest(found.tobytes()), bands.view(np.int64), bits.view(np.int64)

        return read

    added = "n_shingles long, class_key binary, bands array<long>, bits array<long>"
    return scan_texts(documents, [key], text, added, reader, "binary")


def block_pairs(blocks: Column, member: Column) -> Column:
    """The pairs of blocks in which a member meets the others: (0, 0) if there is one block."""
    own = F.pmod(F.xxhash64(member), blocks)
    others = F.sequence(F.lit(0).cast("long"), blocks - 1)
    return F.transform(others, lambda other: F.struct(F.least(own, other).alias("p"), F.greatest(own, other).alias("q")))


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join what near() joins: a tree for each group, never all pairs.

    near(i, others) tells which of the others are near i.
    """
    links, waiting = [], np.arange(count)
    while len(waiting):
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            i = queue.pop()
            found = near(i, waiting)
            reached = waiting[found].tolist()
            links += [(i, j) for j in reached]
            queue += reached
            waiting = waiting[~found]
    return links


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class RareElements:
    """Which open sets hold an element among their rarest.

    Two sets with `least_percent` of their union in common also share that part of
    the larger one, and a greater part of the smaller one. So one of the rarest
    elements of both is the same, if one more is looked at than may differ: `wide`
    elements of the larger set, `narrow` ones of the smaller. Sets that only share
    what is frequent never meet.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray, least_percent: int):
        """`elements`: those of all sets, one set after the other, each from rare to frequent."""
        self.elements, self.starts = elements, np.cumsum(sizes) - sizes
        self.wide = sizes - -(-least_percent * sizes // 100) + 1
        self.narrow = sizes - -(-2 * least_percent * sizes // (100 + least_percent)) + 1
        self.open, self.closed, self.indexes = np.ones(len(sizes), bool), 0, []
        for counts in (self.narrow, self.wide):
            keys = elements[runs(self.starts, counts)]
            order = np.argsort(keys, kind="stable")
            self.indexes.append((keys[order], np.repeat(np.arange(len(sizes)), counts)[order]))
        self.indexed = len(sizes)

    def close(self, sets: np.ndarray) -> None:
        """Leaves sets out from now on; the indexes shrink whenever half of their sets are closed."""
        self.open[sets] = False
        self.closed += len(sets)
        if 2 * self.closed > self.indexed:
            self.indexes = [(k[self.open[h]], h[self.open[h]]) for k, h in self.indexes]
            self.indexed, self.closed = self.indexed - self.closed, 0

    def sharing(self, i: int) -> np.ndarray:
        """The open sets with a rare element in common with set i."""
        found = []
        for count, (keys, holders) in zip((self.wide[i], self.narrow[i]), self.indexes):
            rare = self.elements[self.starts[i] : self.starts[i] + count]
            first, last = (np.searchsorted(keys, rare, side) for side in ("left", "right"))
            found.append(holders[runs(first, last - first)])
        found = np.concatenate(found)
        return np.unique(found[self.open[found]])


def near_set_links(sets: list[np.ndarray], least_percent: int) -> list[tuple[int, int]]:
    """Links that join the sets with `least_percent` of 100 elements of their union in common."""
    sizes = np.array([len(s) for s in sets])
    _, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_rarity = np.empty(len(counts), np.int64)
    by_rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    elements, owners = by_rarity[numbers], np.repeat(np.arange(len(sets)), sizes)
    elements = elements[np.lexsort((elements, owners))]
    index, starts = RareElements(elements, sizes, least_percent), np.cumsum(sizes) - sizes
    marked, links = np.zeros(len(counts), bool), []
    for first in range(len(sets)):
        if not index.open[first]:
            continue
        index.close(np.array([first]))
        queue = [first]
        while queue:
            i = queue.pop()
            others = index.sharing(i)
            least, most = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            others = others[100 * least >= least_percent * most]  # sets of too different a size cannot be near
            if not len(others):
                continue
            own = elements[starts[i] : starts[i] + sizes[i]]
            marked[own] = True
            held = marked[elements[runs(starts[others], sizes[others])]]
            marked[own] = False
            common = np.add.reduceat(held, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            near = others[100 * common >= least_percent * (sizes[i] + sizes[others] - common)]
            if len(near):
                index.close(near)
                links += [(i, j) for j in near.tolist()]
                queue += near.tolist()
    return links


def linked_rows(rows: DataFrame, keys: list[str], order: str, tests: Callable) -> DataFrame:
    """Links (a, b) within each group of `rows`. tests() returns, per task, a function
    from a group's table to the links between its rows, by their numbers."""
    dealt = rows.repartition(*keys).sortWithinPartitions(*keys, order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links_of, a, b = tests(), [], []
        for group in sorted_groups(batches, len(keys)):
            if group.num_rows > 1:
                ids = group.column("id").to_pylist()
                for i, j in links_of(group):
                    a.append(ids[i])
                    b.append(ids[j])
            if len(a) > 50_000:
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
                a, b = [], []
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.mapInArrow(run, "a long, b long")


def candidate_links(classes: DataFrame, least_percent: int) -> DataFrame:
    """Chains of texts that share a bucket and have sketches as near as near copies have.

    Each of the 256 bits differs with half the probability that the sets' minimum
    differs; four standard deviations are allowed for.
    """
    differ = (1 - least_percent / 100) / 2
    most_bits = POSITIONS * differ + 4 * (POSITIONS * differ * (1 - differ)) ** 0.5
    placed = classes.select("id", F.explode("bands").alias("band"))
    crowded = placed.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = placed.join(crowded, "band").join(classes.select("id", "bits"), "id")
    blocks = F.ceil(F.col("size") / BUCKET_BLOCK)
    rows = members.select("band", F.explode(block_pairs(blocks, F.col("id"))).alias("pair"), "id", "bits")

    def tests():
        def links_of(group: pa.Table) -> list[tuple[int, int]]:
            bits = group.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(group.num_rows, -1)
            return spanning_links(
                group.num_rows, lambda i, others: np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= most_bits)

        return links_of

    return linked_rows(rows.select("band", "pair.p", "pair.q", "id", "bits"), ["band", "p", "q"], "id", tests)


def confirmed_links(
    documents: DataFrame, clusters: DataFrame, width: int, least_percent: int, key: str, text: str
) -> DataFrame:
    """Links between texts of one cluster whose full shingle sets are near enough."""
    most = F.greatest(F.sum("n_shingles") / CLUSTER_BLOCK, F.count("*") / CLUSTER_TEXTS)
    weights = clusters.groupBy("cluster").agg(F.ceil(most).alias("blocks"))
    blocks = F.col("blocks")
    placed = clusters.join(weights, "cluster").select("id", "cluster", F.explode(block_pairs(blocks, F.col("id"))).alias("pair"))
    texts = documents.select(F.col(key).alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    rows = placed.join(texts, "id").select("cluster", "pair.p", "pair.q", "id", "text")

    def tests():
        hashes = word_hashes()

        return lambda group: near_set_links([shingles(x.as_py(), width, hashes) for x in group.column("text")], least_percent)

    return linked_rows(rows, ["cluster", "p", "q"], "id", tests)


def find_near_copies(
    documents: DataFrame, width: int = 5, least_percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents that are linked by near-equal texts.

    Two texts are linked if their sets of `width`-word shingles (A-Z lower-cased)
    share at least `least_percent` of 100 elements of their union. A text with
    fewer words is one shingle; one without words, or null, is linked with
    nothing. Returns key, n_shingles, component_id (the smallest key that links
    lead to) and kept (whether it is that key). Keys must be unique and not
    null; other columns are ignored.
    """
    sketches = stored(sketch_texts(documents.where(F.col(key).isNotNull()), width, key, text), "sketches")
    classes = (
        sketches.where("class_key is not null")
        .groupBy("class_key")
        .agg(
            F.min(key).alias("id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("bits").alias("bits"),
        )
    )
    classes = stored(classes, "classes")
    candidates = components(candidate_links(classes, least_percent))
    candidates = candidates.union(candidates.select("component", "component").distinct()).toDF("id", "cluster")
    clusters = candidates.join(classes.select("id", "n_shingles"), "id")
    groups = components(confirmed_links(documents, clusters, width, least_percent, key, text))
    copied = classes.where("copies > 1").select("class_key", "id")
    found = sketches.select(key, "n_shingles", "class_key").join(copied, "class_key", "left")
    found = found.withColumn("id", F.coalesce("id", key)).join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(key, "n_shingles", component.alias("component_id"), (component == F.col(key)).alias("kept"))
