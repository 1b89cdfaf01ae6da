"""Spread rows evenly over shards by a lookup table filled in turns.

Each shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, each claiming the first free slot of its order,
until the table is full; so their shares differ by one slot at most, and when
a shard joins or leaves, nearly all other slots keep their owner. A row's key
hashes to a slot, whose owner is looked up in the broadcast table.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime number of slots, which also bounds what is broadcast.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Number of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need names of their own, and a slot each")
    if slots < 3 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime above 2")
    # Going round a prime number of slots by any step meets every slot.
    at = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard) for every slot of the lookup table."""
    owners, names = (F.split(F.lit(text), "\n") for text in ("\n".join(map(str, fill_table(shards, slots))), "\n".join(shards)))
    table = spark.range(1).select(F.posexplode(owners).alias("_slot", "_owner"))
    return table.select("_slot", F.element_at(names, F.col("_owner").cast("int") + 1).alias("_shard"))


def assign_shards(rows: DataFrame, shards: list[str], key_cols: list[str], shard_col: str = "shard", slots: int = SLOTS) -> DataFrame:
    """``rows`` with the name of each row's shard in a new column ``shard_col``.

    Rows of equal ``key_cols`` share a shard; nulls are values like any other,
    so give a column that tells rows apart, not one that a third of them
    share. No row moves. ``shard_col`` must not be a column yet.
    """
    if shard_col in rows.columns:
        raise ValueError(f"there is a column {shard_col} already")
    slot = F.pmod(F.xxhash64(*(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in key_cols)), F.lit(slots)).cast("int")
    table = F.broadcast(slot_table(rows.sparkSession, shards, slots))
    return rows.withColumn("_slot", slot).join(table, "_slot").drop("_slot").withColumnRenamed("_shard", shard_col)


def write_shards(rows: DataFrame, path: str, shards: list[str], key_cols: list[str], files_per_shard: int = 8) -> str:
    """Write ``rows`` to a new Parquet folder with a subfolder for each shard.

    Each shard is written by ``files_per_shard`` tasks or fewer, so none grows
    with the whole shard.
    """
    placed = assign_shards(rows, shards, key_cols)
    part = F.pmod(F.xxhash64(F.lit(1), *(F.col(f"`{c}`") for c in key_cols)), F.lit(files_per_shard))
    placed.repartition(len(shards) * files_per_shard, "shard", part).write.mode("errorifexists").partitionBy("shard").parquet(path)
    return path
