"""The trie of all conversations' beginnings, with sums over its subtrees.

Conversations that begin with the same turns share the nodes of these turns.  A node is named by a
running hash of its turns.  Such a hash can be put together from the hashes of parts, so even
one conversation can be spread over tasks.

Sums over subtrees come from an Euler tour, the walk around the tree that enters and leaves every node once.
What a subtree holds lies between these two arcs.  The tour is a linked list: tasks first follow it inside blocks
of neighbouring nodes, then the stretches found are ranked by pointer doubling, where each round joins every stretch
with the one that its pointer has reached.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.batches import slices
from trendlake.llm.storage import stored

#: Turns are numbers below this prime, and a row of turns is a number to this base.
PRIME, BASE = (1 << 127) - 1, 0x5DEECE66D1B54A32D192ED03A4C1F0B7
ROOT = bytes(16)
#: Nodes of which one task follows the tour, in memory.
BLOCK = 50_000


def as_key(number: int) -> bytes:
    return number.to_bytes(16, "little")


def as_number(key: bytes) -> int:
    return int.from_bytes(key, "little")


def turn_number(role: str, text: str) -> int:
    named = role.encode()
    return as_number(hashlib.blake2b(len(named).to_bytes(8, "little") + named + text.encode(), digest_size=16).digest()) % PRIME


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """The node of every turn: ``conv_id``, ``depth``, ``key`` of the node, ``before`` (its parent's) and ``bytes`` of the text."""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Depths and hashes as if every conversation began in this task."""
        part, row, conv, depth, number = TaskContext.get().partitionId(), 0, None, 0, 0
        for batch in slices(batches, 2):
            out = []
            for c, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if c != conv:
                    conv, depth, number = c, 0, 0
                before, number = number, (number * BASE + turn_number(role, text)) % PRIME
                depth, row = depth + 1, row + 1
                out.append((part, row, c, depth, as_key(number), as_key(before), len(text.encode())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), layout.types, strict=True)], schema=layout)

    layout = pa.schema({"part": pa.int32(), "row": pa.int64(), "conv_id": pa.int64(), "depth": pa.int64(),
                        "key": pa.binary(), "before": pa.binary(), "bytes": pa.int64()})
    parts = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text").mapInArrow(
        hash_parts, "part int, row long, conv_id long, depth long, key binary, before binary, bytes long"), "turn-hashes")

    # What a conversation that began in earlier tasks brings into each task; one row per task comes here.
    edges = parts.groupBy("part").agg(F.min_by("conv_id", "row").alias("first"), F.max_by(F.struct("conv_id", "depth", "key"), "row").alias("last"))
    carried, conv, depth, number = {}, None, 0, 0
    for task in edges.orderBy("part").collect():
        goes_on = task.first == conv
        if goes_on:
            carried[task.part] = conv, depth, number
        through = goes_on and task.last.conv_id == conv
        number = (as_number(task.last.key) + (number * pow(BASE, task.last.depth, PRIME) if through else 0)) % PRIME
        conv, depth = task.last.conv_id, task.last.depth + (depth if through else 0)

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            convs, depths, keys, befores = (batch.column(i).to_pylist() for i in (2, 3, 4, 5))
            for i, part in enumerate(batch.column(0).to_pylist()):
                conv, depth, number = carried.get(part, (None, 0, 0))
                if convs[i] == conv:
                    shift = number * pow(BASE, depths[i] - 1, PRIME)
                    befores[i] = as_key((as_number(befores[i]) + shift) % PRIME)
                    keys[i] = as_key((as_number(keys[i]) + shift * BASE) % PRIME)
                    depths[i] += depth
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(depths, pa.int64()), pa.array(keys, pa.binary()), pa.array(befores, pa.binary()),
                                              batch.column(6)], ["conv_id", "depth", "key", "before", "bytes"])

    return parts.mapInArrow(join_parts, "conv_id long, depth long, key binary, before binary, bytes long")


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ``conv_id`` of each ``key``, in decimal and joined by commas: ``key``, ``ends_sha256``.

    Many tasks write the numbers of one key; a single task only hashes what they wrote, a piece at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[bytes, list[int]] = {}
            for key, conv in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                pieces.setdefault(key, []).append(conv)
            yield pa.RecordBatch.from_arrays([
                pa.array(pieces, pa.binary()), pa.array([ids[0] for ids in pieces.values()], pa.int64()),
                pa.array([",".join(map(str, ids)) for ids in pieces.values()], pa.string())], ["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        pack = lambda keys, digests: pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
        for batch in slices(batches, 2):
            keys, digests = [], []
            for k, _, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if k == key:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    keys.append(key)
                    digests.append(running.hexdigest())
                key, running = k, hashlib.sha256(ids.encode())
            yield pack(keys, digests)
        if running:
            yield pack([key], [running.hexdigest()])

    written = (members.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
               .mapInArrow(write, "key binary, first long, ids string"))
    return written.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends_sha256 string")


def next_sibling(links: DataFrame) -> DataFrame:
    """``id`` and ``sibling``, the next larger id with the same ``parent``, if any; a parent's children may fill many tasks."""
    ranged = stored(links.select("parent", "id").repartitionByRange("parent", "id").withColumn("part", F.spark_partition_id()), "siblings")
    firsts = ranged.groupBy("part").agg(F.min(F.struct("parent", "id")).alias("first"))
    # One row per task: the first child after its last one.
    after = firsts.select("part", F.lead("first").over(Window.orderBy("part")).alias("after"))
    following = F.lead(F.struct("parent", "id")).over(Window.partitionBy("part").orderBy("parent", "id"))
    found = F.coalesce("inside", "after")
    return (ranged.withColumn("inside", following).join(F.broadcast(after), "part")
            .select("id", F.when(found["parent"] == F.col("parent"), found["id"]).alias("sibling")))


def follow_blocks(nodes: DataFrame, blocks: int) -> DataFrame:
    """Follow the tour inside blocks of nodes with neighbouring ids.

    ``nodes`` has ``id``, ``parent``, ``child`` (the first), ``sibling`` (the next), ``leaf`` and ``saved``.  Arc 2 * id enters a node and arc
    2 * id + 1 leaves it.  Each node gets, for both arcs, the stretch of the tour that they lie in, named by its first arc, and
    the sums of ``leaf`` and ``saved`` over the stretch before them.  ``stretches`` lists those that begin at the node.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        following, weights = {}, {}
        for node, parent, child, sibling, leaf, saved in zip(*(column.to_pylist() for column in table.columns), strict=True):
            following[2 * node] = 2 * node + 1 if child is None else 2 * child
            following[2 * node + 1] = 2 * sibling if sibling is not None else None if parent is None else 2 * parent + 1
            weights[2 * node] = leaf, saved
        place, stretches = {}, {}
        for first in following.keys() - set(following.values()):
            arc, leaves, saved = first, 0, 0
            while arc in following:
                place[arc] = first, leaves, saved
                more = weights.get(arc, (0, 0))
                leaves, saved, arc = leaves + more[0], saved + more[1], following[arc]
            stretches[first] = first, arc, leaves, saved
        ids = table["id"].to_pylist()
        for start in range(0, len(ids), 10_000):
            out = [(i, place[2 * i], place[2 * i + 1], [stretches[a] for a in (2 * i, 2 * i + 1) if a in stretches]) for i in ids[start:start + 10_000]]
            columns = [pa.array([None if x is None else dict(zip(PLACE, x)) for x in c], pa.struct(PLACE)) for c in list(zip(*out))[1:3]]
            begun = pa.array([[dict(zip(STRETCH, x)) for x in row[3]] for row in out], pa.list_(pa.struct(STRETCH)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[start:start + 10_000], pa.int64()), *columns, begun], ["id", "enter", "leave", "stretches"])

    ordered = nodes.select("id", "parent", "child", "sibling", "leaf", "saved").repartitionByRange(blocks, "id")
    place = "struct<stretch: long, leaves: long, saved: long>"
    return ordered.mapInArrow(follow, f"id long, enter {place}, leave {place}, stretches array<struct<stretch: long, next: long, leaves: long, saved: long>>")


PLACE = {"stretch": pa.int64(), "leaves": pa.int64(), "saved": pa.int64()}
STRETCH = {"stretch": pa.int64(), "next": pa.int64(), "leaves": pa.int64(), "saved": pa.int64()}


def rank_stretches(stretches: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` from each stretch to the end of the tour, by pointer doubling."""
    while not stretches.where(F.col("next").isNotNull()).isEmpty():
        reached = stretches.toDF("next", "beyond", "more_leaves", "more_saved")
        stretches = stored(stretches.join(reached, "next", "left").select(
            "stretch", F.col("beyond").alias("next"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "tour")
    return stretches.drop("next")


def conversation_trie(turns: DataFrame, conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, null counting as empty; a conversation's turns are ordered by ``turn``, null
    first, then role and text, and repeated rows are turns of their own.  ``conversations`` lists every ``conv_id``, also those without turns.
    Rows without ``conv_id`` and other columns are ignored.  Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree, its top included), ``saved_tokens`` (summed
    over the subtree: bytes of a node's last text for every member but one) and ``ends_sha256`` (of the ids of conversations that end there).
    Without conversations there are no rows.
    """
    members = stored(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct(), "conversations")
    prefixes = stored(turn_prefixes(turns.where("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("long"))), "prefixes")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("before"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs")
    beginnings = prefixes.groupBy("key", "before", "depth", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    order = ["conv_id", "depth"]
    nodes = stored(beginnings.unionByName(root).repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("id", F.monotonically_increasing_id()), "nodes")

    # Ids rise with conv_id, so siblings ordered by id visit each conversation's own nodes first.
    parents = nodes.select(F.col("key").alias("before"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    links = stored(nodes.select("id", "before").join(parents, "before").select("id", "parent", "parent_conv_id"), "links")
    children = links.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"), F.min("id").alias("child"))
    tree = stored(nodes.join(links, "id", "left").join(next_sibling(links), "id", "left").join(children, "id", "left")
                  .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
                  .withColumn("leaf", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), "tree")

    followed = stored(follow_blocks(tree, max(1, math.ceil(tree.count() / block))), "blocks")
    ranked = rank_stretches(followed.select(F.inline("stretches")))
    entered = ranked.toDF("entered", "enter_leaves", "enter_saved")
    left = ranked.toDF("left", "leave_leaves", "leave_saved")
    sums = (followed.select("id", "enter", "leave", F.col("enter.stretch").alias("entered"), F.col("leave.stretch").alias("left"))
            .join(entered, "entered").join(left, "left").select(
                "id", *[(F.col(f"enter_{x}") - F.col(f"enter.{x}") - F.col(f"leave_{x}") + F.col(f"leave.{x}")).alias(f"subtree_{x}") for x in ("leaves", "saved")]))

    last = prefixes.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    ends = members.join(last, "conv_id", "left").select("conv_id", F.coalesce("key", F.lit(ROOT)).alias("key"))
    return (tree.join(sums, "id").join(id_digests(ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("subtree_leaves").alias("n_leaves"), F.col("subtree_saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
