"""The prefix trie of conversations that begin with a shared head.

Many conversations are stored as their own turns behind the first turns of a
base conversation.  Rebuilding their texts only to find common prefixes would
copy every head once per conversation.  Instead each prefix has a fingerprint
that composes: the turn at position j adds its hash times the j-th power of an
odd number, modulo 2**64.  A rebuilt prefix is then the base's head plus the
difference of two of the conversation's own prefixes, moved by a power, and no
text is read again.

A fingerprint has two such sums.  Equal fingerprints are only trusted where the
last turns refer to the same stored text and the shorter prefixes are equal
too, which makes the whole prefixes equal by induction; otherwise the job stops.

The totals of a subtree need no walk over the tree.  Every node is owned by its
smallest member.  Along one conversation the owned nodes follow the others, so
what a conversation adds to the nodes it passes is known from the place where
its own nodes begin.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.session import saved, work_dir

FAMILY = 100
HEADS = 6
#: Odd bases of the two sums.
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
INVERSES = np.array([pow(int(base), -1, 1 << 64) for base in BASES], dtype=np.uint64)
#: Conversation ids that are joined into one piece of text before hashing.
ENDS_IN_PIECE = 50_000
NODE = ["fa", "fb"]


def _powers(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    """``base`` to the given powers, modulo 2**64."""
    out = np.ones(len(exponents), dtype=np.uint64)
    left, square = exponents.copy(), base
    with np.errstate(over="ignore"):
        while left.any():
            out = np.where(left & 1 == 1, out * square, out)
            left, square = left >> 1, square * square
    return out


def _moved(values: np.ndarray, which: int, by: np.ndarray) -> np.ndarray:
    """Sums of turns moved by so many positions; few conversations are moved
    at all, and by at most five."""
    if not by.any():
        return values
    back, on = np.maximum(-by, 0), np.maximum(by, 0)
    return values * _powers(INVERSES[which], back) * _powers(BASES[which], on)


def _batch(schema: str, columns: list[np.ndarray]) -> pa.RecordBatch:
    names = [part.split()[0] for part in schema.split(", ")]
    columns = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def _longs(names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names.split())


def _positions(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, pos from 1, n_chars, chars (so far), the turn's
    reference and the two sums up to it (a, b) and before it (pa, pb).

    Turns are range-sorted, so a very long conversation spans many tasks; each
    task first reports its last conversation's sums, one row a task."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Numbers and the beginning of the text travel, not the text.
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        "turn",
        role.alias("role"),
        F.substring(text, 1, 64).alias("begin"),
        F.xxhash64(role, text).alias("ta"),
        F.xxhash64(text, role, F.lit(1)).alias("tb"),
        F.xxhash64(F.lit(2), text, role).alias("ref"),
        F.length(text).cast("bigint").alias("n_chars"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "begin", "ta"]
    work_dir(conversations.sparkSession)
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("conv_id", "ta", "tb", "ref", "n_chars").checkpoint()

    def sums(conv, ta, tb, n_chars, carried):
        """Positions and sums of a run of sorted turns that follows ``carried``
        (conv_id, turns, a, b, chars), and what it hands on."""
        fresh = np.append(conv[0] != carried[0], conv[1:] != conv[:-1])
        first = np.flatnonzero(fresh)
        runs = np.cumsum(fresh) - 1
        begins = np.append(0, first) if not fresh[0] else first
        runs = runs + (0 if fresh[0] else 1)
        n0 = np.zeros(len(begins), dtype=np.int64)
        n0[0] = 0 if fresh[0] else carried[1]
        pos = np.arange(len(conv)) - begins[runs] + n0[runs] + 1
        out = []
        for which, hashes in enumerate((ta, tb)):
            terms = hashes.view(np.uint64) * _powers(BASES[which], pos)
            total = np.cumsum(terms, dtype=np.uint64)
            before = np.append(np.uint64(0), total)[begins]
            if not fresh[0]:
                before[:1] -= carried[2 + which]
            after = total - before[runs]
            out += [after, after - terms]
        chars = np.cumsum(n_chars)
        before = np.append(0, chars)[begins]
        if not fresh[0]:
            before[0] -= carried[4]
        chars = chars - before[runs]
        return pos, out, chars, (int(conv[-1]), int(pos[-1]), out[0][-1], out[2][-1], int(chars[-1]))

    nothing = (None, 0, np.uint64(0), np.uint64(0), 0)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried, first = nothing, None
        for batch in batches:
            if batch.num_rows:
                conv, ta, tb, n_chars = _numbers(batch, "conv_id", "ta", "tb", "n_chars")
                first = int(conv[0]) if first is None else first
                carried = sums(conv, ta, tb, n_chars, carried)[-1]
        if first is not None:
            row = np.array([TaskContext.get().partitionId(), first, *carried[:2], 0, 0, carried[4]], dtype=np.int64)
            row[4:6] = np.array(carried[2:4], dtype=np.uint64).view(np.int64)
            yield _batch(ENDS, list(row.reshape(-1, 1)))

    ENDS = _longs("part first conv n a b chars")
    handed, carried = {}, nothing
    for part, first, conv, n, a, b, chars in sorted(map(tuple, ordered.mapInArrow(last, ENDS).collect())):
        handed[part] = carried
        found = np.array([a, b], dtype=np.int64).view(np.uint64)
        if first == conv == carried[0]:
            # The whole task is one conversation that began in an earlier one.
            found = np.concatenate([_moved(found[k : k + 1], k, np.array([carried[1]])) for k in (0, 1)])
            found += np.array(carried[2:4], dtype=np.uint64)
            n, chars = n + carried[1], chars + carried[4]
        carried = (conv, n, *found, chars)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = handed.get(TaskContext.get().partitionId(), nothing)
        for batch in batches:
            if batch.num_rows:
                conv, ta, tb, ref, n_chars = _numbers(batch, "conv_id", "ta", "tb", "ref", "n_chars")
                pos, (a, pa_, b, pb), chars, carried = sums(conv, ta, tb, n_chars, carried)
                yield _batch(TURNS, [conv, pos, n_chars, chars, ref, a, b, pa_, pb])

    TURNS = _longs("conv_id pos n_chars chars ref a b pa pb")
    return ordered.mapInArrow(place, TURNS)


def head_turns(conv_id: Column) -> Column:
    """How many turns of its base a conversation begins with."""
    return F.crc32(conv_id.cast("string").cast("binary")) % HEADS


def _memberships(turns: DataFrame) -> DataFrame:
    """One row per rebuilt conversation and node on its path, the root
    included: the node's fingerprint (fa, fb), its parent's (pa, pb), depth,
    the last turn's reference and length, the code points before it and in
    all, and whether the conversation ends there."""
    first = turns.where(F.col("pos") < HEADS)
    head = F.struct("pos", "a", "b", "pa", "pb", "ref", "n_chars", "chars")
    heads = (
        first.where(F.col("conv_id") % FAMILY == 0)
        .groupBy(F.col("conv_id").alias("base"))
        .agg(F.array_sort(F.collect_list(head)).alias("turns"))
    )
    h = head_turns(F.col("conv_id"))
    at_h = F.col("pos") == h
    own = turns.groupBy("conv_id").agg(
        F.max("pos").alias("n"),
        F.max("chars").alias("chars"),
        *[F.max(F.when(at_h, F.col(c))).alias(f"h{c}") for c in ("a", "b", "chars")],
    )
    own = own.withColumn("h", h).withColumn("base", F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY)))
    none = F.array().cast(heads.schema["turns"].dataType)
    joined = own.join(heads, "base", "left").select(
        "conv_id",
        F.col("h").cast("bigint").alias("h"),
        F.slice(F.coalesce("turns", none), 1, F.col("h").cast("int")).alias("head"),
        F.greatest(F.col("n") - F.col("h"), F.lit(0)).alias("n_own"),
        F.when(F.col("n") > F.col("h"), F.col("chars") - F.coalesce("hchars", F.lit(0))).otherwise(0).alias("own_chars"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ha", "hb", "hchars")],
    )
    end = F.try_element_at("head", F.lit(-1))
    last = [F.when(F.size("head") > 0, end.getField(c)).otherwise(0).alias(f"g{c}") for c in ("a", "b", "chars")]
    paths = saved(joined.select("*", F.size("head").cast("bigint").alias("n_head"), *last), "conversation-paths")

    total = (F.col("gchars") + F.col("own_chars")).alias("total")
    root = F.struct(*[F.lit(0).cast("bigint").alias(f.name) for f in heads.schema["turns"].dataType.elementType])
    in_head = paths.select(
        "conv_id", "n_head", "n_own", total, F.inline(F.concat(F.array(root), "head"))
    ).select(
        "conv_id", "a", "b", "pa", "pb", "pos", "ref", "n_chars", (F.col("chars") - F.col("n_chars")).alias("before"),
        "total", ((F.col("pos") == F.col("n_head")) & (F.col("n_own") == 0)).cast("bigint").alias("ends"),
    )

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = dict(zip(batch.schema.names, _numbers(batch, *batch.schema.names), strict=True))
            by = row["n_head"] - row["h"]
            sums = []
            for name in ("a", "b", "pa", "pb"):
                side = name[-1]
                own = row[name].view(np.uint64) - row[f"h{side}"].view(np.uint64)
                sums.append(row[f"g{side}"].view(np.uint64) + _moved(own, "ab".index(side), by))
            before = row["gchars"] + row["chars"] - row["hchars"] - row["n_chars"]
            ends = (row["pos"] == row["h"] + row["n_own"]).astype(np.int64)
            found = [row["conv_id"], *sums, row["pos"] + by, row["ref"], row["n_chars"], before]
            yield _batch(MEMBERS, [*found, row["gchars"] + row["own_chars"], ends])

    MEMBERS = _longs("conv_id fa fb pa pb depth ref n_chars before total ends")
    after_head = turns.join(paths.drop("head"), "conv_id").where(F.col("pos") > F.col("h"))
    return in_head.toDF(*MEMBERS.replace(" bigint", "").split(", ")).union(after_head.mapInArrow(rebuild, MEMBERS))


def _ends(members: DataFrame) -> DataFrame:
    """Per node where conversations end, the digest of their sorted ids.  Ids are
    joined into pieces by many tasks; only pieces of one node meet in one."""
    ending = members.where("ends = 1").select(*NODE, "conv_id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fa, fb, conv = _numbers(batch, *NODE, "conv_id")
            fresh = np.append(True, (fa[1:] != fa[:-1]) | (fb[1:] != fb[:-1])) if len(fa) else np.zeros(0, dtype=bool)
            cuts = np.flatnonzero(fresh)
            cuts = np.unique(np.append(cuts, np.arange(0, len(fa), ENDS_IN_PIECE)))
            ids = [",".join(map(str, part.tolist())) for part in np.split(conv, cuts[1:])] if len(fa) else []
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[cuts], pa.int64()) for c in (fa, fb, conv)), pa.array(ids, pa.string())],
                names=[*NODE, "first", "ids"],
            )

    pieces = ending.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = pieces.mapInArrow(join, "fa bigint, fb bigint, first bigint, ids string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, done = None, None, []
        for batch in batches:
            for fa, fb, _, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (fa, fb) == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (fa, fb), hashlib.sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(DIGESTS.names, row, strict=True)) for row in done], DIGESTS)
            done = []
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(DIGESTS.names, (*node, running.hexdigest()), strict=True))], DIGESTS)

    DIGESTS = pa.schema([("fa", pa.int64()), ("fb", pa.int64()), ("ends_sha256", pa.string())])
    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return ordered.mapInArrow(digest, "fa bigint, fb bigint, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of rebuilt ``conversations`` (conv_id, turn, role, text;
    further columns are ignored).

    Conversation c begins with the first ``head_turns(c)`` turns of its base, the
    next lower multiple of 100 (all of them if the base has fewer, none if it
    is absent), and goes on with its own turns after as many.  Each distinct
    sequence of first turns is a node; the root has none.  Per node: conv_id (the
    smallest member), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves, saved_tokens (code points that members need not
    repeat, summed over the subtree) and ends_sha256 (of the ids that end here).

    Turns are ordered by turn, null first, then by role and text (its first 64
    characters, then a hash).  Repeated rows are repeated turns.  Null role and
    text are empty.  Rows without conv_id are left out; an empty table has no
    node."""
    members = saved(_memberships(saved(_positions(conversations), "turns")), "trie-members")
    same = (F.min("ref") == F.max("ref")) & (F.min("pa") == F.max("pa")) & (F.min("pb") == F.max("pb"))
    checked = F.when(same, F.min("conv_id")).otherwise(F.raise_error(F.lit("two prefixes share a fingerprint")))
    nodes = members.groupBy(*NODE).agg(
        checked.cast("bigint").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("pa").alias("pa"),
        F.min("pb").alias("pb"),
        F.min("before").alias("before"),
        F.min("ends").alias("childless"),
        F.count(F.lit(1)).alias("n_convs"),
    )
    nodes = saved(nodes, "trie-nodes")
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_depth"), F.min("before").alias("own_before"), F.max("childless").alias("leaf")
    )
    goes_on = (F.col("own_depth") <= F.col("depth") + 1) & (F.col("ends") == 0)
    repeated = F.greatest(F.coalesce("own_before", "total") - F.col("before"), F.lit(0))
    sums = (
        members.join(owners, "conv_id", "left")
        .groupBy(*NODE)
        .agg(
            F.sum(F.when(goes_on, 1).otherwise(0)).alias("n_children"),
            F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
            F.sum(repeated).alias("saved_tokens"),
        )
    )
    parents = nodes.select(F.col("fa").alias("pa"), F.col("fb").alias("pb"), F.col("conv_id").alias("above"))
    is_root = F.col("depth") == 0
    found = nodes.join(sums, NODE).join(_ends(members), NODE, "left").join(parents, ["pa", "pb"])
    return found.select(
        "conv_id",
        "depth",
        F.when(~is_root, F.col("above")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return prefix_trie(spark.read.parquet(os.path.join(root, "conversations.parquet")))
