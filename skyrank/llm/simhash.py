"""Near-duplicate documents by SimHash, found with a self-join of binary tries.

A document's fingerprint holds, for each of 64 bits, what most of its word
shingles' hashes say. Similar texts get fingerprints that differ in few bits.

Fingerprints form a binary trie, one bit a level. The self-join walks pairs
of nodes together from the top, adds up the levels at which they part, and
leaves a pair as soon as it has parted more often than allowed. To spread the
walk over a cluster, the 64 bits are cut into two blocks more than bits may
differ: two fingerprints that are close enough agree in at least two whole
blocks. The walk is done once for each two blocks, among the fingerprints that
agree in both, with the first block on top. Its upper levels then only pair a
node with itself, and every node below them is a unit of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.llm.components import connected_components
from skyrank.sources.workspace import stage

SEED = 42
BITS = 64
#: Fingerprints that one unit of work takes from each side; larger nodes are dealt out in pairs of parts.
PART_ROWS = 1 << 16
#: Rows that a task gathers before it walks them, and node pairs that it follows at a time.
BUFFER_ROWS, PAIRS_AT_ONCE = 1 << 17, 1 << 18


def fingerprint(text: bytes | None, words: int) -> int:
    """The text's fingerprint over shingles of ``words`` words, repeats counted; 0 if it has no word.

    Letters A-Z are lower-cased and ASCII white space separates words. A text
    with fewer words is one shingle.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return _majority(np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64))
    starts = [0, *accumulate(len(t) + 1 for t in tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[words:])]
    return _majority(np.array(hashes, np.uint64))


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes.

    Every eighth bit is counted at a time, in the eight bytes of one integer,
    which cannot overflow within 255 hashes.
    """
    counts = np.zeros((8, 8), np.int64)
    starts = np.arange(0, len(hashes), 255)
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & np.uint64(0x0101010101010101), starts)
        counts[:, k] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    set_bits = counts.reshape(BITS) * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """``id, print`` (a signed 64-bit integer) for every row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(add, f"id {rows.schema['id'].dataType.simpleString()}, print long")


class _Union:
    """Which of some values are known to be connected; each points at the smallest of its set."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.of, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(self.of, up := self.of[self.of]):
                self.of = up

    def changes(self) -> np.ndarray:
        """Running count of neighbours in different sets; equal at both ends of a range that is one set."""
        return np.concatenate([[0], np.cumsum(self.of[1:] != self.of[:-1])])


def walk_tries(values: np.ndarray, pairs: np.ndarray, top: int, budget: int) -> np.ndarray:
    """For each value, the first one that it is connected to by steps of at most ``budget`` bits.

    ``pairs`` has a row ``from_a, to_a, from_b, to_b`` for each pair of trie
    nodes to start at; a node is a sorted range of ``values`` that agree above
    bit ``top``. The same range twice pairs a node with itself.
    """
    union, zeros = _Union(len(values)), {}
    stack = [(top, pairs, np.zeros(len(pairs), np.int8))]
    while stack:
        bit, nodes, parted = stack.pop()
        if len(nodes) > PAIRS_AT_ONCE:
            stack += [(bit, nodes[PAIRS_AT_ONCE:], parted[PAIRS_AT_ONCE:])]
            nodes, parted = nodes[:PAIRS_AT_ONCE], parted[:PAIRS_AT_ONCE]
        a0, a1, b0, b1 = nodes.T
        changes = union.changes()
        known = (union.of[a0] == union.of[b0]) & (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0])
        few = ((a1 - a0) * (b1 - b0) <= 16) | (bit < 0)
        if (now := few & ~known).any():
            _compare(values, nodes[now], budget, union)
        if not (deeper := ~few & ~known).any():
            continue
        nodes, parted = nodes[deeper], parted[deeper]
        a0, a1, b0, b1 = nodes.T
        if bit not in zeros:
            zeros[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)])
        am, bm = a0 + zeros[bit][a1] - zeros[bit][a0], b0 + zeros[bit][b1] - zeros[bit][b0]
        once = a0 != b0
        same = np.concatenate([np.stack([a0, am, b0, bm], 1), np.stack([am, a1, bm, b1], 1)])
        other = np.concatenate([np.stack([a0, am, bm, b1], 1), np.stack([am, a1, b0, bm], 1)[once]])
        for below, bits in ((other, np.concatenate([parted, parted[once]]) + 1), (same, np.tile(parted, 2))):
            keep = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (bits <= budget)
            if keep.any():
                stack.append((bit - 1, below[keep], bits[keep].astype(np.int8)))
    return union.of


def _compare(values: np.ndarray, nodes: np.ndarray, budget: int, union: _Union) -> None:
    """Compare all values below small nodes."""
    a0, a1, b0, b1 = nodes.T
    wide = b1 - b0
    each = (a1 - a0) * wide
    k = np.repeat(np.arange(len(nodes)), each)
    at = np.arange(len(k)) - np.repeat(np.cumsum(each) - each, each)
    i, j = a0[k] + at // wide[k], b0[k] + at % wide[k]
    near = np.bitwise_count(values[i] ^ values[j]) <= budget
    union.add(i[near], j[near])


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """First bit from the top, and width, of each block."""
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _turned(value: Column, by: int) -> Column:
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that connect all fingerprints which ``max_bits`` or fewer bits lead to.

    ``prints`` has one bigint column ``print`` without repeats. Fingerprints
    that are close are always connected through the links, but a dense group
    is held together by about as many links as it has members.
    """
    blocks = _blocks(max_bits)
    pairs_of_blocks = [*combinations(blocks, 2)]

    def block(first: int, width: int) -> Column:
        return F.shiftrightunsigned(_turned(F.col("print"), first), BITS - width)

    turned = prints.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("block"),
                        F.shiftleft(block(*one), two[1]).bitwiseOR(block(*two)).alias("node"),
                        _turned(F.col("print"), one[0]).alias("value"),
                    )
                    for k, (one, two) in enumerate(pairs_of_blocks)
                ]
            )
        ).alias("x")
    ).select("x.*")
    # Written first, so that Spark knows its size before it joins: few nodes are large unless there are dense groups.
    large = turned.groupBy("block", "node").count().where(F.col("count") > PART_ROWS)
    large = stage(large.select("block", "node", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")), "large-nodes")
    dealt = (
        turned.join(large, ["block", "node"], "left")
        .withColumn("part", F.pmod(F.xxhash64("value"), F.coalesce("parts", F.lit(1))).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .select(
            "block",
            "node",
            F.least("part", "with").alias("one"),
            F.greatest("part", "with").alias("two"),
            (F.col("part") > F.col("with")).cast("int").alias("side"),
            "value",
        )
    )
    unit = ["block", "node", "one", "two"]
    top = BITS - 1 - min(width for _, width in blocks)
    firsts = np.array([first for (first, _), _ in pairs_of_blocks], np.uint64)

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        block, node, one, two, side, value = columns
        new = np.ones(len(value), bool)
        new[1:] = (np.diff(block) != 0) | (np.diff(node) != 0) | (np.diff(one) != 0) | (np.diff(two) != 0)
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(value))
        own = one[start] == two[start]
        middle = end - np.add.reduceat(side, start)
        pairs = np.stack([start, np.where(own, end, middle), np.where(own, start, middle), end], 1)
        pairs = pairs[(end - start > 1) & (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])]
        bits = value.view(np.uint64)
        to = walk_tries(bits, pairs, top, max_bits)
        back = firsts[block]
        plain = np.where(back > 0, (bits >> back) | (bits << (np.uint64(BITS) - np.maximum(back, 1))), bits)
        at = np.flatnonzero(to != np.arange(len(to)))
        return pa.RecordBatch.from_arrays(
            [pa.array(plain[at].view(np.int64)), pa.array(plain[to[at]].view(np.int64))], ["a", "b"]
        )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
            if len(held[0]) < BUFFER_ROWS:
                continue
            last = np.flatnonzero(np.any([np.diff(c) != 0 for c in held[:4]], axis=0))
            if len(last):  # the last unit may go on in the next batch
                yield links([c[: last[-1] + 1] for c in held])
                held = [c[last[-1] + 1 :] for c in held]
        if held and len(held[0]):
            yield links(held)

    return dealt.repartition(*unit).sortWithinPartitions(*unit, "side", "value").mapInArrow(walk, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if at most ``max_bits`` bits of their fingerprints
    differ. ``component_id`` is the smallest id that links lead to, the
    document's own included. Texts that are null or hold no word have the
    fingerprint zero and are linked like any other. Rows that repeat come back
    repeated; a null id is never the smallest. An empty table gives an empty
    result. Other columns are not read.
    """
    prints = stage(fingerprints(docs, id_column, text_column, words), "fingerprints")
    distinct = stage(prints.groupBy("print").agg(F.min("id").alias("first_id")), "fingerprints")
    roots = connected_components(near_links(distinct.select("print"), max_bits))
    classes = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root")
    )
    heads = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = classes.join(heads, "root").select("print", "component_id")
    return prints.join(members, "print").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id.

    Rows that repeat an id count as one document and one of them stays. Rows
    without an id cannot be told apart and stay.
    """
    found = stage(near_duplicates(docs, id_column, text_column, words, max_bits), "near-duplicates")
    ids = found.where(F.col(id_column).isNotNull()).groupBy(id_column)
    ids = ids.agg(F.count("*").alias("rows"), F.min("component_id").alias("kept_id"))
    gone = ids.where(F.col("kept_id") != F.col(id_column)).select(id_column)
    again = ids.where((F.col("kept_id") == F.col(id_column)) & (F.col("rows") > 1)).select(id_column)
    if again.isEmpty():
        return docs.join(gone, id_column, "left_anti").select(*docs.columns)
    once = docs.join(again, id_column, "left_semi").dropDuplicates([id_column])
    return docs.join(gone.union(again), id_column, "left_anti").select(*docs.columns).union(once.select(*docs.columns))
