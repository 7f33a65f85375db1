"""Near-duplicate texts by DartMinHash.

A text is the multiset of its five-word shingles; a shingle that occurs w times owns a region of
width w.  Darts, whose places follow from hashes alone, are thrown into the regions, and each
coordinate of the signature keeps its earliest dart.  Two texts share a coordinate with the
probability of their weighted Jaccard similarity.  Bands of coordinates name buckets.

Every two texts of a bucket are compared by their shared shingles, unless other links already connect
them.  Large buckets are dealt out in parts, two of which meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.storage import read_table, stored
from trendlake.operators.joins import bounded_side

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares no bucket in 1 of 38,000 cases: (1 - 0.8 ** ROWS) ** BANDS.
BANDS, ROWS = 20, 4
#: Texts of a bucket, and bytes of their shingles, in one part.
PART_TEXTS, PART_BYTES = 256, 8 << 20
#: Words that a task hashes at a time, few enough for the processor's cache, and that it sketches at a time.
HASHED_WORDS, SKETCHED_WORDS = 10_000, 100_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2 ** 64, and their inverses."""
    return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(length, x, np.uint64)]))
                 for x in (int(ODD), pow(int(ODD), -1, 1 << 64)))


def run_hashes(texts: list[list[str]], size: int) -> np.ndarray:
    """A hash for each run of ``size`` words of each text; a shorter text is one run.

    The hash of a run is a polynomial of its bytes, taken from running sums over all texts.
    """
    data = np.frombuffer("".join([w + " " for words in texts for w in words]).encode(), np.uint8)
    counts = np.array([len(words) for words in texts])
    runs = np.maximum(counts - size + 1, 1)
    # Word numbers at which the runs begin and end.
    first = np.arange(runs.sum()) + np.repeat(np.cumsum(counts) - counts - (np.cumsum(runs) - runs), runs)
    last = first + np.repeat(np.minimum(counts, size), runs) - 1
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])[first]
    powers, inverses = byte_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mixed((sums[ends[last]] - sums[starts]) * inverses[starts])


def shingle_units(texts: list[list[str]]) -> list[np.ndarray]:
    """For each text, which must have words, one hash for each occurrence of each shingle, sorted by shingle."""
    overlap = SHINGLE_WORDS - 1
    parts = [words[at:at + HASHED_WORDS + overlap] for words in texts for at in range(0, max(1, len(words) - overlap), HASHED_WORDS)]
    hashes = np.concatenate([run_hashes(group, SHINGLE_WORDS) for group in by_size(parts, HASHED_WORDS)])
    units = np.split(hashes, np.cumsum([max(1, len(words) - overlap) for words in texts])[:-1])
    for i, shingles in enumerate(units):
        shingles.sort()
        if (shingles[1:] == shingles[:-1]).any():
            nth = np.arange(len(shingles)) - np.searchsorted(shingles, shingles)
            units[i] = np.where(nth > 0, mixed(shingles + nth.astype(np.uint64) * ODD), shingles)
    return units


def by_size(texts: Iterable[list[str]], most: int) -> Iterator[list[list[str]]]:
    """Groups of texts in order, each of at most ``most`` words or one text."""
    group, words = [], 0
    for text in texts:
        if group and words + len(text) > most:
            yield group
            group, words = [], 0
        group.append(text)
        words += len(text)
    if group:
        yield group


def dart_signatures(units: list[np.ndarray], coordinates: int, more: float = 1.0) -> np.ndarray:
    """For each text, given by its equally wide units, the earliest dart of each coordinate.

    Darts hit a unit at random times, one for each unit of time on average.  Only those up to a
    limit are thrown.  Texts with an empty coordinate get a later limit, which leaves earlier darts as they are.
    """
    sizes = np.array([len(u) for u in units])
    text = np.repeat(np.arange(len(units)), sizes)
    limit = more * coordinates * (math.log(coordinates) + 3) / sizes
    hit, clock, thrown = np.concatenate(units), np.zeros(len(text)), 0
    darts, times, places = [], [], []
    while len(hit):
        step = max(1, 4096 // len(hit))  # few units are left: throw several darts at each
        throws = mixed(hit[:, None] + ODD * np.arange(thrown + 1, thrown + step + 1, dtype=np.uint64))
        at = clock[:, None] - np.cumsum(np.log(((throws >> np.uint64(11)) + 0.5) / float(1 << 53)), axis=1)
        thrown += step
        row, column = np.nonzero(at < limit[text][:, None])
        darts.append(throws[row, column])
        times.append(at[row, column])
        # The time comes from a dart's leading bits, the coordinate from the last eleven.
        places.append(text[row] * coordinates + ((darts[-1] & np.uint64(2047)) * np.uint64(coordinates) >> np.uint64(11)).astype(np.int64))
        on = at[:, -1] < limit[text]
        hit, clock, text = hit[on], at[on, -1], text[on]
    order = np.argsort(-np.concatenate(times))
    signatures = np.zeros(len(units) * coordinates, np.uint64)
    signatures[np.concatenate(places)[order]] = np.concatenate(darts)[order]  # the earliest is written last
    signatures = signatures.reshape(len(units), coordinates)
    short = np.flatnonzero((signatures == 0).any(axis=1))
    if len(short):
        signatures[short] = dart_signatures([units[i] for i in short], coordinates, 2 * more)
    return signatures


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """For each text, a bucket for each band of its signature."""
    rows = signatures.reshape(len(signatures), bands, -1)
    weights = mixed(np.arange(1, rows.shape[2] + 1, dtype=np.uint64)) | np.uint64(1)
    return mixed((rows * weights).sum(axis=2) + np.arange(bands, dtype=np.uint64) * ODD)


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place``, ``node``, ``buckets`` and ``units`` of every text.

    Texts with the same shingles share a ``node``.  ``units`` are the sorted shingle units in 32 bits.
    A text without words has no buckets, and its ``place`` for a node.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in by_size(((t or "").lower().split() for t in batch.column(2).to_pylist()), SKETCHED_WORDS):
                rows, at = batch.slice(at, len(group)), at + len(group)
                nodes = rows.column(1).to_numpy().copy()
                buckets, kept = [[]] * len(group), [b""] * len(group)
                worded = [i for i, words in enumerate(group) if words]
                if worded:
                    units = shingle_units([group[i] for i in worded])
                    found = band_buckets(dart_signatures(units, BANDS * ROWS), BANDS).view(np.int64)
                    sums = np.array([[u.sum(), len(u)] for u in units], np.uint64)
                    nodes[worded] = mixed(sums[:, 0] + sums[:, 1] * ODD).view(np.int64)
                    for i, own, b in zip(worded, units, found, strict=True):
                        buckets[i], kept[i] = b, np.sort((own >> np.uint64(32)).astype(np.uint32)).tobytes()
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(nodes), pa.array(buckets, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
                                                 ["doc_id", "place", "node", "buckets", "units"])

    return stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("place"), "text").mapInArrow(
        sketched, f"doc_id {kind}, place long, node long, buckets array<long>, units binary"), "sketches")


def spanning_links(units: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of texts of ``similarity`` or more that connect all texts which any such pairs connect.

    A text is compared with all others, unless it is in the largest class found so far: of two
    texts in different classes, one is outside the largest.
    """
    sizes = np.array([len(u) for u in units])
    starts = np.cumsum(sizes) - sizes
    distinct, shingles = np.unique(np.concatenate(units), return_inverse=True)
    label, waiting, links = np.arange(len(units)), np.ones(len(units), bool), []
    while True:
        left = np.flatnonzero(waiting & (label != np.bincount(label).argmax()))
        if not len(left):
            return links
        one = left[0]
        waiting[one] = False
        own = np.zeros(len(distinct), np.int32)
        own[shingles[starts[one]:starts[one] + sizes[one]]] = 1
        shared = np.add.reduceat(own[shingles], starts)
        near = np.flatnonzero((shared >= similarity * (sizes + sizes[one] - shared)) & (label != label[one]))
        classes, first = np.unique(label[near], return_index=True)
        links.extend((int(one), int(other)) for other in near[first])
        label[np.isin(label, classes)] = label[one]


def to_smallest(nodes: np.ndarray, links: list[tuple[int, int]]) -> np.ndarray:
    """Pairs of each node that ``links`` connect with the smallest node that they connect it to."""
    classes = {}
    for pair in links:
        one, other = (classes.get(i, [i]) for i in pair)
        joined = one + other
        classes.update(dict.fromkeys(joined, joined))
    pairs = [(nodes[i], nodes[members].min()) for i, members in classes.items()]
    return np.array([pair for pair in pairs if pair[0] != pair[1]], np.int64).reshape(-1, 2)


def link_nodes(sketches: DataFrame, similarity: float) -> DataFrame:
    """Links that connect all different texts which share a bucket and are similar: ``node``, ``other``."""
    texts = sketches.select("node", "buckets", F.length("units").alias("bytes")).dropDuplicates(["node"])
    members = texts.select("node", F.explode("buckets").alias("bucket"), "bytes")
    parts = F.ceil(F.greatest(F.col("size") / PART_TEXTS, F.col("bytes") / PART_BYTES))
    # Of buckets with the same texts, one is enough.
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"), F.bit_xor("node").alias("texts"))
               .where("size > 1").groupBy("size", "bytes", "texts").agg(F.min("bucket").alias("bucket")).select("bucket", parts.alias("parts")))
    crowded = stored(members.drop("bytes").join(buckets, "bucket"), "crowded")
    nodes = bounded_side(crowded.select("node").distinct())
    units = sketches.select("node", "units").join(nodes, "node", "left_semi").dropDuplicates(["node"])
    # Each part meets every other part of its bucket; a single part meets itself.
    part = F.pmod("node", "parts")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda o: (o != part) | (F.col("parts") == 1))
    meetings = (crowded.join(units, "node").select("bucket", "node", "units", part.alias("part"), F.explode(others).alias("with"))
                .select("bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "node", "units"))

    def linked(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        found = spanning_links([np.frombuffer(u.as_buffer(), np.uint32) for u in table["units"]], similarity)
        # Buckets that hold the same near copies then give the same links, not a chain of their own each.
        pairs = to_smallest(nodes, found)
        return pa.table({"node": pairs[:, 0], "other": pairs[:, 1]})

    return stored(meetings.groupBy("bucket", "low", "high").applyInArrow(linked, "node long, other long").distinct(), "links")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``class``."""
    edges = stored(links.select("node", "other").union(links.select("other", "node")).distinct(), "edges")
    labels = stored(edges.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("class")), "labels")
    while True:
        near = edges.join(labels.select(F.col("node").alias("other"), "class"), "other").groupBy("node").agg(F.min("class").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("class").alias("before"), F.least("class", "near").alias("class"))
        jump = labels.select(F.col("node").alias("class"), F.col("class").alias("beyond"))
        after = stored(lower.join(jump, "class", "left").select("node", "before", F.least("class", "beyond").alias("class")), "labels")
        labels = after.select("node", "class")
        if after.where(F.col("class") != F.col("before")).isEmpty():
            return labels


def find_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near copies of every document: ``doc_id``, ``place``, ``class_id``, ``class_size``, ``kept``.

    Words are lower-cased runs between white space.  Classes are what links of ``similarity`` or more
    connect; ``class_id`` is the smallest id in the class, and the document that stays.  A null id
    counts only where no other is there.  A text without words is alone in its class.  Rows that
    repeat id and text (``place`` is the hash of both) are in one class and share the decision.
    """
    sketches = sketch_texts(docs)
    classes = connected(link_nodes(sketches, similarity))
    found = stored(sketches.select("doc_id", "place", "node").join(classes, "node", "left")
                   .select("doc_id", "place", F.coalesce("class", "node").alias("class")), "classes")
    # The row that stays: the smallest id, then the smallest hash.
    first = found.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")).alias("first"),
                                       F.count("*").alias("class_size"))
    return found.join(first, "class").select(
        "doc_id", "place", F.col("first.doc_id").alias("class_id"), "class_size",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("place") == F.col("first.place"))).alias("kept"))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, with its own columns; of rows that repeat id and text, one."""
    winners = find_near_copies(docs, similarity).where("kept").select(F.col("doc_id").alias("id"), "place").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("spot"))
    same = (keyed["spot"] == winners["place"]) & keyed["row.doc_id"].eqNullSafe(winners["id"])
    once = Window.partitionBy("place", "id").orderBy(F.lit(0))
    return keyed.join(winners, same).withColumn("nth", F.row_number().over(once)).where("nth = 1").select("row.*")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near copies in the ``documents`` table, one row per document."""
    return find_near_copies(read_table(spark, root, "documents")).drop("place")
