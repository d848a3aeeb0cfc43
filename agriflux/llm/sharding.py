"""Training shards that all carry the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriflux.llm.ranks import add_position

# Ranges of the shuffle order (and of the fractional rank) that are sorted apart from each other.
SLICES = 1024


def interleave(df: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id",
               seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 in each shard) to every row.

    Proportional stratified interleaving: the rows of each stratum are shuffled by a seeded hash
    of their key, row ``r`` of ``n`` gets the fractional rank ``(r + 0.5) / n``, all rows are
    ordered by that rank, and the order is cut into shards whose row counts differ by at most
    one. Every stretch of the order, and so every shard, holds each stratum in proportion, give
    or take a row or two.

    A null stratum is a stratum of its own; a null or repeated key is allowed, and equal rows may
    take each other's place. An empty table gives an empty table. Other columns pass through;
    columns already called ``shard`` or ``slot`` are replaced.
    """
    rows = df.drop("shard", "slot").select(
        F.struct("*").alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_hash"),
        F.col(key).alias("_key"))
    ranked = add_position(rows, ["_stratum"], F.pmod("_hash", F.lit(SLICES)),
                          [F.col("_hash"), F.col("_key")], "_rank", "_size")
    spread = ranked.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size"))
    placed = add_position(spread, [], F.floor(F.col("_fraction") * SLICES),
                          [F.col("_fraction"), F.col("_stratum"), F.col("_rank")], "_place", "_total")
    shard = F.expr(f"(_place * {shards}) div _total")
    first = F.expr(f"(shard * _total + {shards} - 1) div {shards}")
    return (placed.withColumn("shard", shard)
            .select("_row.*", F.col("shard").cast("int").alias("shard"), (F.col("_place") - first).alias("slot")))
