"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is divided into equal arcs.  Every shard owns several virtual nodes, and an arc belongs
to the next virtual node clockwise.  A shard takes documents up to its load limit; those beyond
it continue clockwise to the next shard with room.  Only the counts per arc, whose number is
fixed, reach the driver: they decide which ranks of an arc go to which shard.
"""

from __future__ import annotations

import json
import zlib
from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.storage import read_table, stored

SHARDS = 24
ARC_BITS = 14
VIRTUAL_NODES = 128
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 8


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, arc_bits: int = ARC_BITS) -> list[int]:
    """The shard of each arc: that of the first virtual node at or after it on the ring."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            nodes.setdefault(zlib.crc32(f"{shard}/{node}".encode()) >> (32 - arc_bits), shard)
    owner, owners = nodes[min(nodes)], [0] * (1 << arc_bits)
    for arc in reversed(range(1 << arc_bits)):
        owner = owners[arc] = nodes.get(arc, owner)
    return owners


def load_limits(total: int, shards: int) -> list[int]:
    """Documents that each shard may hold: as even as whole documents allow."""
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def place_arcs(counts: dict[int, int], owners: list[int], limits: list[int]) -> list[dict]:
    """Which ranks of which arc go to which shard, walking the ring clockwise.

    Each piece has ``arc``, ``low`` and ``high`` (ranks from ``low``, below ``high``), ``shard`` and
    ``first``, the slot of rank ``low`` in the shard.  An arc's own documents are placed before
    those that arrive from earlier arcs.
    """
    room, held, pieces, waiting = list(limits), [0] * len(limits), [], deque()

    def fill(shard: int, queue: deque) -> None:
        while queue and room[shard]:
            arc, low, high = queue.popleft()
            n = min(room[shard], high - low)
            pieces.append({"arc": arc, "low": low, "high": low + n, "shard": shard, "first": held[shard]})
            room[shard] -= n
            held[shard] += n
            if low + n < high:
                queue.appendleft((arc, low + n, high))

    for arc, shard in enumerate(owners):
        own = deque([(arc, 0, counts[arc])] if arc in counts else [])
        fill(shard, own)
        fill(shard, waiting)
        waiting.extend(own)
    for shard in owners:
        fill(shard, waiting)
    return pieces


def assign_shards(docs: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Shards hold the same number of documents, give or take one, and slots number them from 0
    without gaps.  ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text has no bytes
    and the checksum of an empty one.  Rows that are alike are placed one by one.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length("text") + ROW_BYTES).cast("long").alias("bytes"), F.crc32(text).alias("text_crc32"))
    rows = rows.select("doc_id", F.coalesce("bytes", F.lit(ROW_BYTES)).alias("size"), "text_crc32",
                       F.xxhash64("doc_id", "text_crc32").alias("place"))
    arc = F.shiftrightunsigned("place", 64 - ARC_BITS)
    ranked = stored(rows.withColumn("arc", arc).withColumn("rank", F.row_number().over(
        Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32", "size")) - 1), "ring")
    counts = {r.arc: r.n for r in ranked.groupBy("arc").agg(F.count("*").alias("n")).collect()}  # one row per arc
    pieces = place_arcs(counts, ring_owners(shards, virtual_nodes), load_limits(sum(counts.values()), shards))
    kind = "array<struct<arc: long, low: long, high: long, shard: int, first: long>>"
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(pieces)), kind)))
    inside = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return (ranked.join(F.broadcast(table), "arc").where(inside)  # a few pieces for each arc
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - F.col("low")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every row of ``documents``; shards differ by one row at most."""
    return assign_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
