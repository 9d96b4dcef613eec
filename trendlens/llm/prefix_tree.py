"""A tree of the beginnings that conversations share, with what training could save by computing each once.

Every distinct sequence of first turns (role and text) is a node, down from the
empty sequence. Its members are the conversations that start with it.

1. A conversation becomes a path: 24 bytes a turn, the digest of its role and text
   and the text's length. Equal paths are packed with their members' ids, so a
   conversation held by very many ids takes few rows.
2. Paths are sorted and dealt into shards, each a stretch of the sorted order. A
   shard numbers its turns densely and packs its tree into two arrays: a turn leads
   from a node to slot BASE[node] + turn, if CHECK of that slot names the node.
   Walking all paths through the arrays adds up the nodes' figures.
3. Only the nodes that the last path of one shard and the first of a later one both
   pass lie in several shards. For each shard Spark finds how deep these go. A node
   is counted as new where it comes first, so the shards' figures for these upper
   nodes are merged by adding them.

A conversation's turns follow their number, nulls first, and within one number role
and digest. A null role or text counts as empty. Rows without a conversation id are
left out. Repeated rows are turns like any others. An empty table gives no rows. A task
holds the paths of its shard, so a single conversation must fit in it at 24 bytes a turn.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trendlens.runtime import ensure_checkpoint_dir

TURN_BYTES = 24
#: Turns in a shard, roughly, once there are more shards than the least number.
SHARD_TURNS, LEAST_SHARDS = 1_000_000, 64
#: Ids of one path are packed by ranges of 2**ID_BITS.
ID_BITS = 9
#: Free slots tried for a node's children before they go to the end.
TRIES = 8
NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODES = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string")


class DoubleArray:
    """A tree of number sequences in two arrays, built from sorted sequences.

    ``turns`` holds the sequences one after the other, dense numbers from 0, and ``sizes`` how long each is.
    """

    def __init__(self, turns: np.ndarray, sizes: np.ndarray):
        self.base, self.check, self.used = array("q", [0]), array("q", [-1]), bytearray(b"\1")
        self.free = 1
        starts, states = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64)
        for depth in range(int(sizes.max(initial=0))):
            going = np.flatnonzero(sizes > depth)
            turn, state = turns[starts[going] + depth], states[going]
            # Sorted sequences that share a beginning stand together.
            new = np.ones(len(going), bool)
            new[1:] = (turn[1:] != turn[:-1]) | (state[1:] != state[:-1])
            child, parent = turn[new], state[new]
            cuts = np.flatnonzero(np.diff(parent, prepend=-1))
            bases = [self._place(int(parent[a]), child[a:b]) for a, b in zip(cuts, [*cuts[1:], len(child)])]
            slots = np.repeat(np.array(bases, np.int64), np.diff(cuts, append=len(child))) + child
            states[going] = slots[np.cumsum(new) - 1]
        self.base, self.check = np.array(self.base), np.array(self.check)

    def _place(self, parent: int, children: np.ndarray) -> int:
        """Find room for a node's children and return its base."""
        children = np.sort(children)
        low, offsets = int(children[0]), (children - children[0]).tolist()
        self.free = slot = self._next_free(self.free)
        for _ in range(TRIES):
            if not any(self.used[slot + k:slot + k + 1] == b"\1" for k in offsets):
                break
            slot = self._next_free(slot + 1)
        else:
            slot = len(self.used)
        more = slot + offsets[-1] + 1 - len(self.used)
        if more > 0:
            self.used.extend(bytes(more))
            self.base.extend([0] * more)
            self.check.extend([-1] * more)
        for k in offsets:
            self.used[slot + k] = 1
            self.check[slot + k] = parent
        self.base[parent] = slot - low
        return slot - low

    def _next_free(self, slot: int) -> int:
        found = self.used.find(0, slot)
        return len(self.used) if found < 0 else found

    def follow(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The nodes that the turns lead to, -1 where there is none."""
        slots = self.base[states] + turns
        inside = (slots >= 0) & (slots < len(self.check))
        slots[~inside] = 0
        return np.where(inside & (self.check[slots] == states), slots, -1)


def _dense(path_turns: np.ndarray) -> np.ndarray:
    """Number turns in the order they first occur, so that the children of a node mostly have neighbouring numbers."""
    _, first, code = np.unique(path_turns, return_index=True, return_inverse=True)
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    return number[code]


def shard_nodes(paths: list[bytes], members: np.ndarray, lowest: np.ndarray, ends: list[str], before: int, after: int) -> pa.RecordBatch:
    """The nodes of a shard's sorted distinct ``paths``.

    ``members`` says how many conversations have each path, ``lowest`` their smallest id, and ``ends`` the digest of their
    ids. ``before`` is the depth of the deepest node shared with an earlier shard, ``after`` with a later one, -1 if none.
    """
    joined = b"".join(paths)
    turns = _dense(np.frombuffer(joined, f"S{TURN_BYTES}"))
    chars = np.frombuffer(joined, ">i8").reshape(-1, TURN_BYTES // 8)[:, 2].astype(np.int64)
    sizes = np.array([len(path) // TURN_BYTES for path in paths])
    starts = np.cumsum(sizes) - sizes
    tree = DoubleArray(turns, sizes)

    count = len(tree.check)
    n_convs, length, end = np.zeros(count, np.int64), np.zeros(count, np.int64), np.full(count, -1)
    first = np.full(count, np.iinfo(np.int64).max)
    fresh, onward, keys = np.ones(count, bool), np.zeros(count, bool), {}
    levels, states = [], np.zeros(len(paths), np.int64)
    for depth in range(int(sizes.max()) + 1):
        going = np.flatnonzero(sizes >= depth)
        if depth:
            at = starts[going] + depth - 1
            states[going] = tree.follow(states[going], turns[at])
            length[states[going]] = chars[at]
        here = states[going]
        levels.append(here[np.flatnonzero(np.diff(here, prepend=-1))])
        np.add.at(n_convs, here, members[going])
        np.minimum.at(first, here, lowest[going])
        ended = going[sizes[going] == depth]
        end[states[ended]] = ended
        for path, deepest, marked, mark in ((0, before, fresh, False), (len(paths) - 1, after, onward, True)):
            if depth <= deepest:
                marked[states[path]] = mark
    for path, deepest in ((0, before), (len(paths) - 1, after)):
        digest, state = hashlib.sha256(), np.zeros(1, np.int64)
        for depth in range(deepest + 1):
            if depth:
                at = starts[path] + depth - 1
                digest.update(joined[at * TURN_BYTES:(at + 1) * TURN_BYTES])
                state = tree.follow(state, turns[at:at + 1])
            keys[int(state[0])] = digest.digest()

    children, below = np.zeros(count, np.int64), np.zeros(count, bool)
    nodes = np.concatenate(levels)
    parent = tree.check[nodes[1:]]
    np.add.at(children, parent, fresh[nodes[1:]])
    below[parent] = True
    leaves = (~below & ~onward).astype(np.int64)
    saved = (n_convs - fresh) * length
    for level in reversed(levels[1:]):
        for figure in (leaves, saved):
            np.add.at(figure, tree.check[level], figure[level])

    above = np.concatenate([[0], parent])
    key = [keys.get(s) for s in nodes.tolist()]
    columns = [
        pa.array(key, pa.binary()), pa.array([None, *(keys.get(s) for s in parent.tolist())], pa.binary()),
        np.repeat(np.arange(len(levels)), [*map(len, levels)]), first[nodes],
        pa.array(first[above], mask=np.arange(len(nodes)) == 0), n_convs[nodes], children[nodes], leaves[nodes], saved[nodes],
        pa.array([ends[k] if k >= 0 else None for k in end[nodes].tolist()], pa.string())]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      [field.split()[0] for field in _NODES.split(", ")])


def _paths(turns: DataFrame, ids: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(path, block, n, lowest, ids): conversations packed by path and range of ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    code = F.concat(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")), F.lpad(F.hex(F.length(text).cast("long")), 16, "0"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.struct(F.col(turn_col).alias("turn"), role.alias("role"), code.alias("code")).alias("said"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(conv_col).cast("long").alias("conv")), allowMissingColumns=True)
    said = F.transform(F.sort_array(F.collect_list("said")), lambda turn: turn["code"])
    whole = (rows.where(F.col("conv").isNotNull()).groupBy("conv").agg(F.unhex(F.array_join(said, "")).alias("path")))
    members = F.sort_array(F.collect_list("conv"))
    return (whole.groupBy("path", F.shiftright("conv", ID_BITS).alias("block"))
            .agg(F.count("*").alias("n"), F.min("conv").alias("lowest"), F.array_join(members.cast("array<string>"), ",").alias("ids")))


def _common_turns(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard with rows, the turns that its first path shares with the shard before, and its last with the next."""
    @F.arrow_udf("long")
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([_shared_turns(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.int64())

    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).checkpoint(eager=True)
    filled = sorted(row["shard"] for row in ends.select("shard").collect())
    if len(filled) < 2:
        return {shard: (-1, -1) for shard in filled}
    after = shards.sparkSession.createDataFrame([*zip(filled, filled[1:])], "shard int, next int")
    pairs = ends.join(after, "shard").select("next", "last").join(ends.select(F.col("shard").alias("next"), "first"), "next")
    deep = {row["next"]: row["deep"] for row in pairs.select("next", common("last", "first").alias("deep")).collect()}
    return {shard: (deep.get(shard, -1), deep.get(later, -1)) for shard, later in zip(filled, [*filled[1:], None])}


def _shared_turns(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    differs = np.flatnonzero(np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size))
    return int(differs[0] if len(differs) else size) // TURN_BYTES


def shared_beginnings(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node, named by its smallest member and its depth.

    ``ids`` may name conversations without turns, which are members of the root alone. Columns: conv_id, depth,
    parent_conv_id (the parent's smallest member), n_convs, n_children, n_leaves (childless nodes below and including it),
    saved_tokens (characters of text that need no second pass if each node below and including it is computed once), and
    ends_sha256, a digest of the comma-joined ids of the conversations that end there.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    packed = _paths(turns, ids, conv_col, turn_col, role_col, text_col).checkpoint(eager=True)
    total = packed.agg(F.sum(F.length("path"))).first()[0] or 0
    shards = (packed.repartitionByRange(max(LEAST_SHARDS, total // (SHARD_TURNS * TURN_BYTES)), "path")
              .sortWithinPartitions("path", "block").withColumn("shard", F.spark_partition_id()).checkpoint(eager=True))
    common = _common_turns(shards)

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, members, lowest, ends, shard = [], [], [], [], None
        for batch in batches:
            for path, n, low, names, shard in zip(*(column.to_pylist() for column in batch.columns)):
                if paths and path == paths[-1]:
                    members[-1] += n
                    ends[-1].update(b"," + names.encode())
                    continue
                paths.append(path)
                members.append(n)
                lowest.append(low)
                ends.append(hashlib.sha256(names.encode()))
        if paths:
            yield shard_nodes(paths, np.array(members), np.array(lowest), [e.hexdigest() for e in ends], *common[shard])

    nodes = shards.select("path", "n", "lowest", "ids", "shard").mapInArrow(grown, _NODES).checkpoint(eager=True)
    upper = (nodes.where(F.col("key").isNotNull()).groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256")))
    every = nodes.where(F.col("key").isNull()).unionByName(upper)
    named = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named"))
    found = every.where(F.col("parent_key").isNull()).unionByName(
        every.where(F.col("parent_key").isNotNull()).join(named, "parent_key").withColumn("parent_conv_id", F.col("named")).drop("named"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
