"""Quality classifier by importance resampling.

Two generative models over hashed n-grams, one of good labelled texts and one of the whole corpus,
give each document a log weight: how much likelier the good texts' model makes it.  Gumbel noise
turns the weights into a sample without replacement, taken with one threshold.

The n-grams are words, pairs of neighbouring words, and runs of four character classes, which also
speak for words never seen before, and repetitions of a word right after itself or after one other word.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.storage import read_table, stored
from trendlake.llm.thresholds import KEY_SPACE, cut_points

#: Labelled documents that the model is fitted on, at most.
LABELLED = 50_000
BUCKET_BITS = 14
#: Behind the hashed n-grams: words, words like the one before, words like the one before that.
BUCKETS = (1 << BUCKET_BITS) + 3
WORD_BITS = 16
#: Added to found and expected counts of words, so that rare words weigh little.
WORD_PRIOR = 5
#: Bytes of a text that are counted at a time.
SEGMENT = 1 << 20


def character_classes() -> bytes:
    """For each byte its class: lower-case and non-ASCII letters, capitals, digits, space, each other sign."""
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    return bytes(4 + signs.index(b) if b in signs else 0 if b >= 128 or chr(b).islower() else 1 if chr(b).isupper()
                 else 2 if chr(b).isdigit() else 3 for b in range(256))


def features(text: str, classes: bytes) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
    """Buckets of the text's n-grams, and how often each counts."""
    data = text.encode().translate(classes)
    for start in range(0, len(data), SEGMENT):
        part = np.frombuffer(data[start:start + SEGMENT + 3], np.uint8).astype(np.uint32)
        if len(part) > 3:
            grams = part[:-3] | part[1:-2] << 6 | part[2:-1] << 12 | part[3:] << 18
            yield (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), 1
    words = text.split()
    yield (np.arange(1 << BUCKET_BITS, BUCKETS),
           np.array([len(words), sum(map(eq, words, words[1:])), sum(map(eq, words, words[2:]))]))


def word_buckets(text: str) -> np.ndarray:
    """Buckets of the text's words and pairs of neighbouring words, whatever their case."""
    words = text.lower().split()
    hashes = np.fromiter(map(crc32, map(str.encode, words)), np.uint32, len(words))
    pairs = (hashes[:-1] ^ hashes[:-1] >> np.uint32(15)) * np.uint32(0x85EBCA6B) + hashes[1:]
    return (np.concatenate([hashes, pairs]) * np.uint32(2654435761)) >> np.uint32(32 - WORD_BITS)


def word_weight(text: str, raw: np.ndarray, good: np.ndarray, counted: bool) -> float:
    """Log likelihood ratio of the text's words, from counts in all and in good labelled texts.

    A text that is ``counted`` among the good ones is weighed without its own words, like a text never seen before.
    """
    buckets, times = np.unique(word_buckets(text), return_counts=True)
    own = times if counted else 0
    expected = raw[buckets] * ((good.sum() - np.sum(own)) / max(raw.sum(), 1))
    return float((times * np.log((good[buckets] - own + WORD_PRIOR) / (expected + WORD_PRIOR))).sum())


def log_ratios(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What good labelled texts and all texts (``text``, ``quality``) say about each bucket.

    The first result has log likelihood ratios, the second the counts of word buckets in all and in good texts.
    """
    classes = character_classes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS + (1 << WORD_BITS)), np.int64)
        for batch in batches:
            for text, quality in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for buckets, times in features(text or "", classes):
                    if isinstance(times, int):
                        found = np.bincount(buckets, minlength=BUCKETS)
                    else:
                        found = np.zeros(BUCKETS, np.int64)
                        found[buckets] = times
                    sums[0, :BUCKETS] += found
                    if quality == 1:
                        sums[1, :BUCKETS] += found
                words = word_buckets(text or "")
                np.add.at(sums[0, BUCKETS:], words, 1)
                if quality == 1:
                    np.add.at(sums[1, BUCKETS:], words, 1)
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0][used]), pa.array(sums[1][used])], ["bucket", "raw", "good"])

    sums = np.zeros((2, BUCKETS + (1 << WORD_BITS)))
    totals = (docs.select("text", "quality").mapInArrow(count, "bucket long, raw long, good long")
              .groupBy("bucket").agg(F.sum("raw"), F.sum("good")))
    for bucket, raw, good in totals.collect():  # one row for each bucket at most
        sums[:, bucket] = raw, good
    raw, good = (np.log((s + 1) / (s.sum() + BUCKETS)) for s in sums[:, :BUCKETS])
    return good - raw, sums[:, BUCKETS:]


def best_cut(weights: list[float], good: list[bool]) -> float:
    """The log weight that parts good from bad labelled documents with the fewest errors per class."""
    order = np.argsort(weights)
    w, g = np.array(weights, float)[order], np.array(good)[order]
    lost = np.concatenate([[0], np.cumsum(g)]) / g.sum()
    kept_bad = 1 - np.concatenate([[0], np.cumsum(~g)]) / (~g).sum()
    at = int(np.argmin(lost + kept_bad))
    low, high = w[max(at - 1, 0)], w[min(at, len(w) - 1)]
    return float((low + high) / 2)


def score_documents(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """Log weight and decision for every document: ``doc_id``, ``place``, ``log_weight``, ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); up to ``labelled`` of its rows, picked by hash,
    fit the good texts' model and the size of the sample: as many documents as weigh more than
    the value that best parts the labelled ones.  Without labels of both kinds every document is
    kept.  An empty or null text weighs 0.  Rows that repeat id and text (``place`` is the hash of both) share a decision.
    """
    sample = (labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("id"), "quality")
              .orderBy(F.xxhash64("id"), "quality").limit(labelled).groupBy("id").agg(F.min("quality").alias("quality")))
    marked = (docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("place"))
              .join(F.broadcast(stored(sample, "labelled")), F.col("doc_id") == F.col("id"), "left").drop("id"))
    (ratios, word_counts), classes = log_ratios(marked), character_classes()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(sum((ratios[buckets] * times).sum() for buckets, times in features(text or "", classes)))
                       + word_weight(text or "", *word_counts, quality == 1)
                       for text, quality in zip(batch.column("text").to_pylist(), batch.column("quality").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("place"), batch.column("quality"), pa.array(weights, pa.float64())],
                                             ["doc_id", "place", "quality", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(marked.mapInArrow(score, f"doc_id {kind}, place long, quality int, log_weight double"), "scores")
    known = scored.where("quality is not null").select("log_weight", "quality").limit(labelled).toPandas()
    if known["quality"].nunique() < 2:
        return scored.select("doc_id", "place", "log_weight", F.lit(True).alias("kept"))
    cut = best_cut(list(known["log_weight"]), list(known["quality"] == 1))
    return gumbel_top(scored.drop("quality"), scored.where(F.col("log_weight") > cut).count())


def gumbel_top(scored: DataFrame, k: int) -> DataFrame:
    """Mark as ``kept`` a sample of ``k`` rows without replacement, drawn in proportion to exp(``log_weight``).

    A row's noise comes from its ``place``, so reruns draw the same sample.
    """
    even = (F.shiftrightunsigned(F.xxhash64("place"), 11) + 0.5) / float(1 << 53)
    noisy = scored.withColumn("noisy", F.col("log_weight") - F.log(-F.log(even)))
    low, high = noisy.agg(F.min("noisy"), F.max("noisy")).first()
    depth = (F.lit(high) - F.col("noisy")) / F.lit(max(high - low, 1e-9)) * (KEY_SPACE - 1)
    keyed = noisy.withColumn("key", depth.cast("long"))
    budget = scored.sparkSession.range(1).select(F.lit("all").alias("grp"), F.lit(1).alias("part"), F.lit(k).alias("budget"))
    cut = cut_points(keyed.select(F.lit("all").alias("grp"), "key", F.lit(1).alias("weight")), budget).first().cut
    return keyed.select("doc_id", "place", "log_weight", (F.col("key") < cut).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with their own columns."""
    rejected = (score_documents(docs, labels).where(~F.col("kept")).select(F.col("doc_id").alias("id"), "place").distinct())
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("spot"))
    same = keyed["row.doc_id"].eqNullSafe(rejected["id"]) & (keyed["spot"] == rejected["place"])
    return keyed.join(rejected, same, "left_anti").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Log weight and decision for every row of ``documents``, learned from ``labels``."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels")).drop("place")
