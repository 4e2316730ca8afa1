"""Balanced shards on a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring. A row belongs to the first shard
clockwise from where its key hashes to. A shard takes no more than its share;
what it cannot take goes on clockwise to the next shard with room. Shards are
equally full in the end, and when their number changes, most rows stay.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrank.llm.literal import literal_rows
from skyrank.sources.workspace import stage

PLACES_PER_SHARD = 64
CELLS_PER_PLACE = 8


def ring(shards: int, places: int = PLACES_PER_SHARD) -> tuple[int, dict[int, int]]:
    """The number of cells, a power of two, and the shard that stands at each occupied cell.

    Cells are numbered by the upper bits of a hash, so with more shards each
    cell is halved, and all places stay where they were on the ring. A place
    taken by a shard of lower number moves on to the next free cell.
    """
    bits = (shards * places * CELLS_PER_PLACE - 1).bit_length()
    cells = 1 << bits
    taken: dict[int, int] = {}
    for shard in range(shards):
        for place in range(places):
            cell = int.from_bytes(hashlib.blake2b(f"{shard}/{place}".encode(), digest_size=8).digest()) >> (64 - bits)
            while cell in taken:
                cell = (cell + 1) % cells
            taken[cell] = shard
    return cells, taken


def deal(counts: dict[int, int], shards: int, places: int = PLACES_PER_SHARD, slack: float = 0.0) -> list[tuple]:
    """``cell, first, end, shard, slot``: which rows of each cell go where.

    ``counts`` has the rows of each cell. Rows are numbered within a cell;
    those from ``first`` up to ``end`` take the shard's slots from ``slot`` on. A
    shard takes its own rows first, then what others could not, step by step
    clockwise. Without ``slack`` the shards' counts differ by one at most; with
    it, a shard may take so much more than the average.
    """
    cells, taken = ring(shards, places)
    stands = sorted(taken)
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    if slack:
        room = [-int(-(1 + slack) * total // shards)] * shards
    slots, dealt, at = [0] * shards, [], 0
    waiting = []
    for cell in sorted(counts):
        while at < len(stands) and stands[at] < cell:
            at += 1
        waiting.append((cell, 0, counts[cell], at % len(stands)))
    while waiting:
        left = []
        for cell, first, end, at in waiting:
            shard = taken[stands[at]]
            take = min(end - first, room[shard])
            if take:
                dealt.append((cell, first, first + take, shard, slots[shard]))
                slots[shard] += take
                room[shard] -= take
            if first + take < end:
                left.append((cell, first + take, end, (at + 1) % len(stands)))
        waiting = left
    return dealt


def sharded(
    rows: DataFrame, shards: int, key_column: str = "doc_id", places: int = PLACES_PER_SHARD, slack: float = 0.0
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps within a shard).

    The key's hash decides the place on the ring; null is a key like any other.
    Rows with equal keys stand side by side and are dealt like others if their
    shard is full. Columns named ``shard`` or ``slot`` are replaced. An empty table
    stays empty.

    Rows are sorted along the ring and stored, so that their numbers hold when a
    task is repeated. Only the number of rows in each cell, of which there are
    as many however large the table is, is dealt on the driver.
    """
    spark = rows.sparkSession
    cells, _ = ring(shards, places)
    place = F.xxhash64(F.lit("shard"), F.col(key_column))
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    keyed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.shiftrightunsigned(place, 64 - (cells - 1).bit_length()).cast("int").alias("cell"),
        place.alias("place"),
        F.monotonically_increasing_id().alias("tie"),  # equal keys may fill more than one partition
    )
    order = ["cell", "place", "tie"]
    ordered = stage(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "row", "cell", F.monotonically_increasing_id().alias("number")
        ),
        "ring",
    )
    part = F.shiftright("number", 33)  # the upper bits count partitions, the lower ones rows
    pieces = ordered.groupBy("cell", part.alias("part")).agg(F.min("number").alias("start"), F.count("*").alias("rows"))
    pieces = stage(pieces, "ring-pieces")
    counts = {r["cell"]: r["rows"] for r in pieces.groupBy("cell").agg(F.sum("rows").alias("rows")).collect()}
    dealt = literal_rows(
        spark, deal(counts, shards, places, slack), "cell int, first long, end long, shard int, first_slot long"
    )
    earlier = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A cell and a partition meet about once, so these are few rows however many there are to deal.
    pieces = pieces.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("start"))
    numbered = ordered.withColumn("part", part).join(F.broadcast(pieces.select("cell", "part", "before")), ["cell", "part"])
    numbered = numbered.withColumn("at", F.col("number") + F.col("before"))
    inside = (F.col("at") >= F.col("first")) & (F.col("at") < F.col("end"))
    placed = numbered.join(F.broadcast(dealt), (numbered["cell"] == dealt["cell"]) & inside)
    return placed.select("row.*", "shard", (F.col("first_slot") + F.col("at") - F.col("first")).alias("slot"))
