"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank as
a share of its source's rows says how far through the source it lies; sorting all
rows by that share interleaves the sources in proportion, so any run of the
sorted rows, and with it every shard, matches the whole table's mixture. Each
source begins at a random phase, so that the few rows of many small sources
spread out as well.

No source is ranked in one task: rows lie in cells, along the shuffled order of
their source and later along the common order, and running totals over the cells
give each row its place. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.storage import partition_starts, stored

# Cells for each shuffle partition, so that tasks get about equally many rows.
CELLS_PER_PARTITION = 8


def _share(hashed: Column) -> Column:
    """A hash as a number from 0 to 1, in the order of the hashes."""
    return hashed.cast("double") / F.lit(2.0 ** 64) + 0.5


def assign_shards(rows: DataFrame, shards: int = 8, source_col: str = "source", id_col: str = "doc_id",
                  seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps).

    The rows of two shards differ by one at most, and each source has its share of
    every shard. Ids, sources and ``seed`` alone decide, except among rows without
    an id or with a repeated one. A null source is a source of its own. Columns
    that are called ``shard`` or ``slot`` are replaced. All columns of ``rows``
    travel through two shuffles: select what is needed.
    """
    kept = [f"`{c}`" for c in rows.columns if c not in ("shard", "slot")]
    cells = CELLS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cell(share: Column) -> Column:
        return F.least(F.floor(share * cells), F.lit(cells - 1)).cast("int")

    # Row numbers are stored before they are used. They spread out rows that have no id.
    base = stored(rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("number")).select(
        "row", F.coalesce(F.concat(F.lit("="), F.col(f"row.`{source_col}`").cast("string")), F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), F.coalesce(F.col(f"row.`{id_col}`").cast("string"), F.concat(F.lit("row "), "number")))
        .alias("order"), "number").withColumn("cell", cell(_share(F.col("order")))), "rows-to-shard")

    per_source = Window.partitionBy("source")
    sizes = base.groupBy("source", "cell").agg(F.count("*").alias("size")).select(
        "source", "cell", F.sum("size").over(per_source).alias("total"),
        (F.sum("size").over(per_source.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("source", "cell").orderBy("order", "number")) - 1
    phase = _share(F.xxhash64(F.lit(seed + 1), "source"))
    through = (F.col("before") + F.col("place") + phase) / F.col("total")
    mixed = stored(base.withColumn("place", place).join(sizes, ["source", "cell"]).select(
        "row", "source", "order", "number", through.alias("through"), cell(through).alias("part"), F.lit(1).alias("one")), "mixed-rows")

    count = mixed.count()
    within = F.row_number().over(Window.partitionBy("part").orderBy("through", "source", "order", "number")) - 1
    placed = (mixed.withColumn("within", within).join(partition_starts(mixed, "part", "one"), "part")
              .withColumn("at", F.col("first") + F.col("within"))
              .withColumn("shard", F.expr(f"cast(at * {shards} div {max(1, count)} as int)")))
    first = F.expr(f"(shard * {count}L + {shards - 1}) div {shards}")
    return placed.select("row.*", "shard", (F.col("at") - first).alias("slot"))


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` to a new folder, one subfolder a shard, its files in the order of the slots."""
    files = F.floor(F.col("slot") / rows_per_file)
    (assigned.withColumn("file", files).repartition("shard", "file").sortWithinPartitions("shard", "file", "slot")
     .drop("file").write.partitionBy("shard").parquet(path))
