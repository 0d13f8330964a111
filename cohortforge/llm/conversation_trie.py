"""Find which openings conversations share, and what sharing them would save.

Conversations that begin with the same turns run through the same nodes of a
prefix trie.  Each conversation becomes a path of 16-byte turn hashes.  Sorted
paths are cut into shards, and each shard writes its part of the trie as
balanced parentheses: a node opens, its subtrees follow, it closes.  The matching
parenthesis delimits a node's subtree, counts of `()` pairs up to a place give
its leaves, and running sums its savings.  The excess of open over closed
parentheses is kept in blocks with a tree of their minima, which leads to the
match without reading what lies between.

Neighbouring shards share a spine: the nodes that the last path of one and the
first path of the next have in common.  A node's own length, and its place among
its parent's children, count in the first shard that has it, so the parts of a
spine node simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.runtime import checkpointed

#: Parentheses in a block of the excess.
BLOCK = 64
#: Turns of sorted paths that one piece of a trie is built from, unless a single path has more.
PIECE_TURNS = 1 << 19
MARK = 16
NOBODY = hashlib.sha256(b"").hexdigest()
_NODES = (
    "node binary, parent binary, conv_id bigint, parent_conv_id bigint, depth bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
)


class Parentheses:
    """Balanced parentheses (1 opens, 0 closes) with a tree over the least excess of each block."""

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)
        blocks = max(1, -(-len(bits) // BLOCK))
        self.size = 1 << (blocks - 1).bit_length()
        excess = np.full(self.size * BLOCK, len(bits) + 1, np.int64)
        excess[: len(bits)] = np.cumsum(2 * bits.astype(np.int64) - 1)
        self.excess = excess.reshape(self.size, BLOCK)
        self.least = np.empty(2 * self.size, np.int64)
        self.least[self.size :] = self.excess.min(axis=1)
        for at in range(self.size.bit_length() - 2, -1, -1):
            self.least[1 << at : 2 << at] = self.least[2 << at : 4 << at].reshape(-1, 2).min(axis=1)

    def _in_block(self, blocks: np.ndarray, after: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """First place past `after` in each block whose excess is `wanted`; -1 if there is none."""
        out = np.empty(len(blocks), np.int64)
        for at in range(0, len(blocks), 1 << 14):  # bounds the copies of blocks
            part = slice(at, at + (1 << 14))
            hit = (self.excess[blocks[part]] == wanted[part, None]) & (np.arange(BLOCK) > after[part, None])
            out[part] = np.where(hit.any(axis=1), hit.argmax(axis=1), -1)
        return out

    def closes(self) -> np.ndarray:
        """The matching place of each opening parenthesis."""
        block, place = np.divmod(self.opens, BLOCK)
        wanted = self.excess[block, place] - 1
        found = self._in_block(block, place, wanted)
        far = np.flatnonzero(found < 0)
        # On to the next subtree of blocks until one falls low enough, then down to its first such block.
        node = block[far] + self.size
        going = np.ones(len(far), bool)
        while going.any():
            following = node[going] + 1
            node[going] = following // (following & -following)
            going[going] = self.least[node[going]] > wanted[far[going]]
        while (high := node < self.size).any():
            node[high] *= 2
            node[high] += self.least[node[high]] > wanted[far[high]]
        block[far] = node - self.size
        found[far] = self._in_block(block[far], np.full(len(far), -1), wanted[far])
        return block * BLOCK + found


def _spine_names(path: bytes, depths: int) -> list[bytes]:
    """Hash of the path's first 0, 1, ... turns."""
    seen, out = hashlib.md5(), []
    for d in range(depths + 1):
        seen.update(path[(d - 1) * MARK : d * MARK] if d else b"")
        out.append(seen.digest())
    return out


def _shared_turns(a: bytes, b: bytes) -> int:
    both = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a[:both], np.uint8) != np.frombuffer(b[:both], np.uint8))
    return int(differ[0] if len(differ) else both) // MARK


def trie_piece(paths: list[bytes], sizes: np.ndarray, n: np.ndarray, first: np.ndarray, ends: list[str], before: bytes | None) -> pa.RecordBatch:
    """The trie's nodes on sorted distinct paths that follow the path `before`.

    `sizes` has the length of each turn, path after path; `n` and `first` are the
    number of conversations on each path and the smallest id.  Nodes that other
    pieces may share carry their name in `node`, for their parts to be added up.
    """
    depths = np.array([len(p) // MARK for p in paths], np.int64)
    at = np.concatenate([[0], np.cumsum(depths)])
    row = np.repeat(np.arange(len(paths)), depths)
    turn = np.arange(at[-1]) - at[row]
    marks = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    # Turns that each path shares with the one before it in this piece.
    shared = np.zeros(len(paths), np.int64)
    old = np.flatnonzero((row > 0) & (turn < depths[row - 1]))
    same = np.zeros(len(row), bool)
    same[old] = (marks[old] == marks[at[row[old] - 1] + turn[old]]).all(axis=1)
    if len(row):
        stops = np.where(same, at[-1] + 1, turn)
        full = depths > 0
        shared[full] = np.minimum(np.minimum.reduceat(stops, at[:-1][full]), depths[full])

    new = np.flatnonzero(turn >= shared[row])
    depth = np.concatenate([[0], turn[new] + 1])
    made_by = np.concatenate([[0], row[new]])
    # Per path: close what the path before had alone, open what is new.
    closed = np.concatenate([[0], depths[:-1] - shared[1:], [depths[-1] + 1]])
    opened = np.concatenate([depths - shared, [0]])
    opened[0] += 1
    runs = np.stack([closed, opened], axis=1).ravel()
    trie = Parentheses(np.repeat(np.tile([0, 1], len(closed)), runs).astype(np.uint8))
    close = trie.closes()
    count = len(depth)
    past = np.arange(count) + (close - trie.opens + 1) // 2  # first node after the subtree

    # The paths below a node follow each other.
    end_node = np.cumsum(depths - shared)
    last = np.searchsorted(end_node, past)
    walked = np.concatenate([[0], np.cumsum(n)])
    n_convs = walked[last] - walked[made_by]
    smallest = np.minimum.reduceat(np.append(first, np.iinfo(np.int64).max), np.stack([made_by, last], axis=1).ravel())[::2]

    known = -1 if before is None else _shared_turns(before, paths[0])
    own = np.ones(count, np.int64)
    own[: known + 1] = 0  # nodes that an earlier piece has counted
    leaf = (close == trie.opens + 1).astype(np.int64)
    if before is not None and known == len(before) // MARK:
        leaf[known] -= 1  # it was childless there
    # The parent is the last node before that is one turn shorter.
    keys = depth * count + np.arange(count)
    order = np.argsort(keys)
    parent = order[np.maximum(np.searchsorted(keys[order], keys - count) - 1, 0)]
    children = np.bincount(parent[1:], own[1:], minlength=count).astype(np.int64)
    length = np.concatenate([[0], sizes[new]])

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[past] - sums[:-1]

    names: list[bytes | None] = [None] * count
    for k, name in zip(range(known + 1), _spine_names(paths[0], max(known, 0))):
        names[k] = name
    spine, k = _spine_names(paths[-1], int(depths[-1])), int(end_node[-1])
    while True:  # up from the last path's end
        names[k] = spine[depth[k]]
        if not k:
            break
        k = parent[k]
    ended: list[str | None] = [None] * count
    for k, sha in zip(end_node.tolist(), ends):
        ended[k] = sha
    above = [names[p] for p in parent.tolist()]
    above[0] = None
    return pa.RecordBatch.from_arrays(
        [
            pa.array(names, pa.binary()), pa.array(above, pa.binary()), pa.array(smallest),
            pa.array(smallest[parent], mask=np.arange(count) == 0), pa.array(depth), pa.array(n_convs), pa.array(children),
            pa.array(below(leaf)), pa.array(below((n_convs - own) * length)), pa.array(ended, pa.string()),
        ],
        ["node", "parent", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"],
    )


def _trie_pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Rows of shard, path, sizes, n, first and ends by shard and path; a row without n is the path before the shard."""
    shard, before, held, turns = None, None, [], 0

    def piece():
        paths, sizes, n, first, ends = zip(*held)
        return trie_piece(list(paths), np.concatenate(sizes).astype(np.int64), np.array(n, np.int64), np.array(first, np.int64), list(ends), before)

    for batch in batches:
        sizes = batch.column(2)
        flat, at = sizes.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(np.diff(sizes.offsets.to_numpy()))])
        columns = [batch.column(i).to_pylist() for i in (0, 1, 3, 4, 5)]
        for i, (own, path, n, first, ends) in enumerate(zip(*columns)):
            if held and (own != shard or turns > most):
                yield piece()
                before, held, turns = held[-1][0], [], 0
            if own != shard:
                shard, before = own, None
            if n is None:
                before = path
            else:
                held.append((path, flat[at[i] : at[i + 1]], n, first, ends))
                turns += len(path) // MARK + 1
    if held:
        yield piece()


def _listed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of path key and id, sorted, to one row a key: how many ids, the smallest, and the SHA-256 of their list."""
    key, sha, n, first = None, None, 0, None
    for batch in batches:
        out = []
        for own, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own != key:
                if key is not None:
                    out.append((key, n, first, sha.hexdigest()))
                key, sha, n, first = own, hashlib.sha256(), 0, i
            sha.update(b",%d" % i if n else b"%d" % i)
            n += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["key", "n", "first", "ends"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (key, n, first, sha.hexdigest())], ["key", "n", "first", "ends"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, `path` (a 16-byte hash for each turn, in order) and `sizes` (code points of each text)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    known = turns.where("conv_id is not null").select("conv_id", "turn", mark.alias("mark"), F.length(text).alias("size"))
    entry = F.struct(F.col("turn").isNotNull().alias("dated"), "turn", "mark", "size")
    lists = known.groupBy("conv_id").agg(F.array_sort(F.collect_list(entry)).alias("turns"))
    if conversations is not None:
        lists = conversations.where("conv_id is not null").select("conv_id").distinct().join(lists, "conv_id", "full")
        lists = lists.withColumn("turns", F.coalesce("turns", F.array()))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["mark"])), ""))
    return lists.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row for each distinct opening of the conversations, from the empty one (depth 0) on.

    `turns` has conv_id, turn, role and text.  Turns are read by number, null
    first, and by a hash of their content where numbers repeat; a null role or
    text is empty, and rows without a conv_id are left out.  `conversations`
    adds ids of conversations that may have no turn.

    conv_id is the smallest of the n_convs conversations that begin so, and
    parent_conv_id that of the opening one turn shorter.  n_children counts the
    openings one turn longer, n_leaves the childless ones from here on.
    saved_tokens tells how many code points needn't be read again, from here on,
    if each shared turn is read once.  ends_sha256 is the SHA-256 of the ids of
    the conversations that end here, in ascending order and joined by commas.
    Without conversations there are no rows.

    A conversation is held as one row of about 20 bytes a turn.  Copies are
    counted before paths are sorted; the ids of a large group of copies pass
    through one task as a stream, as their list's hash demands.
    """
    convs = checkpointed(conversation_paths(turns, conversations).withColumn("key", F.unhex(F.md5("path"))), "conversation_paths")
    distinct = convs.groupBy("key").agg(F.any_value("path").alias("path"), F.any_value("sizes").alias("sizes"))
    ids = convs.select("key", F.col("conv_id").cast("bigint")).repartition("key").sortWithinPartitions("key", "conv_id")
    listed = ids.mapInArrow(_listed_ids, "key binary, n bigint, first bigint, ends string")
    paths = checkpointed(distinct.join(listed, "key").drop("key"), "distinct_paths")

    sharded = checkpointed(paths.repartitionByRange("path").withColumn("shard", F.spark_partition_id()), "trie_shards")
    # One row a shard: the last path of the shard before it.
    bounds = sharded.groupBy("shard").agg(F.max("path").alias("path"))
    before = bounds.select("shard", F.lag("path").over(Window.orderBy("shard")).alias("path")).where("path is not null")
    rows = sharded.select("shard", "path", "sizes", "n", "first", "ends").unionByName(before, allowMissingColumns=True)
    parts = rows.repartition("shard").sortWithinPartitions("shard", "path", F.col("n").asc_nulls_first()).mapInArrow(
        lambda batches: _trie_pieces(batches, piece_turns), _NODES
    )
    parts = checkpointed(parts, "trie_parts")

    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = checkpointed(
        parts.where("node is not null").groupBy("node").agg(
            F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *added, F.max("ends").alias("ends")
        ),
        "trie_spines",
    )
    nodes = parts.where("node is null").unionByName(spines, allowMissingColumns=True)
    above = spines.select(F.col("node").alias("above"), F.col("conv_id").alias("above_id"))
    return nodes.join(above, nodes["parent"] == above["above"], "left").select(
        "conv_id", "depth", F.when(F.col("parent").isNotNull(), F.col("above_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256"),
    )
