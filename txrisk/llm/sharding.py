"""Uniform shuffle of a table into shards of exact sizes.

A corpus is dealt into shards so that every assignment with the right shard
sizes is equally likely, without ever ordering the whole table in one place:

1. rows fall into blocks by a hash of their content;
2. a communication matrix says how many rows each block sends to each shard.
   It is drawn from the multivariate hypergeometric distribution whose
   margins are the block sizes and the shard sizes, so shard sizes are exact;
3. every block is permuted and its first rows go to the first shard, the next
   ones to the second, and so on, as the matrix says;
4. every shard is permuted again, in ranges of a second hash, which gives
   each row its slot.

Only the block sizes (at most ``MAX_BLOCKS`` numbers) reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents, written

BLOCK_ROWS = 20_000
MAX_BLOCKS = 4096


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good + bad`` are good ones.

    numpy samples populations below 10^9.  Larger ones are sampled by
    inversion over the values within 12 standard deviations of the mode.
    """
    if good == 0 or draws == 0:
        return 0
    if bad == 0:
        return draws
    total = good + bad
    if total < 10**9:
        return int(rng.hypergeometric(good, bad, draws))
    lowest, highest = max(0, draws - bad), min(draws, good)
    mode = min(highest, max(lowest, (draws + 1) * (good + 1) // (total + 2)))
    spread = (draws * (good / total) * (bad / total) * ((total - draws) / (total - 1))) ** 0.5
    reach = int(12 * spread) + 12
    k = np.arange(max(lowest, mode - reach), min(highest, mode + reach) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1])])


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(blocks)
    room = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = []
    for rows in blocks:
        sent, left, rest = [], rows, sum(room)
        for shard in range(shards):
            rest -= room[shard]
            count = draw_hypergeometric(rng, room[shard], rest, left)
            sent.append(count)
            left -= count
        room = [r - s for r, s in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in it).

    The result depends on the rows' content and ``seed`` only: a repeated run,
    or a task repeated after an executor is lost, deals alike.  Rows that are
    equal in every column are interchangeable.  An empty table stays empty.
    Columns of ``rows`` called ``shard`` or ``slot`` give way to the new ones.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    content = [F.col(f"`{c}`") for c in columns]
    hashes = [F.xxhash64(F.lit(seed), *content).alias("first"), F.xxhash64(F.lit(seed + 1), *content).alias("second")]
    # Sizes are counted on the hashes alone, so that counting exchanges no whole rows.
    keys = written(rows.select(*hashes), "shard-keys")
    n_blocks = max(1, min(MAX_BLOCKS, -(-keys.count() // BLOCK_ROWS)))
    block = F.pmod(F.xxhash64("first"), F.lit(n_blocks)).cast("int")
    sizes = dict(keys.groupBy(block).count().collect())
    matrix = communication_matrix([sizes.get(b, 0) for b in range(n_blocks)], shards, seed)
    ends = [(b, [int(x) for x in np.cumsum(sent)]) for b, sent in enumerate(matrix)]
    plan = F.broadcast(spark.createDataFrame(ends, "block int, ends array<bigint>"))

    def deal(keyed: DataFrame, *order: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("block").orderBy("first", "second", *order))
        return keyed.withColumn("block", block).withColumn("place", place).join(plan, "block").select(
            *order,
            "second",
            F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
            # Ranges of the second hash, each of about one block's rows.
            F.pmod(F.shiftright("second", 40), F.lit(max(1, -(-n_blocks // shards)))).cast("int").alias("range"),
        )

    at_range = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        deal(keys)
        .groupBy("shard", "range")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "range", F.coalesce(F.sum("n").over(at_range), F.lit(0)).alias("before"))
    )
    in_range = F.row_number().over(Window.partitionBy("shard", "range").orderBy("second", "row"))
    return (
        deal(rows.select(F.struct(*content).alias("row"), *hashes), "row")
        .withColumn("place", in_range)
        .join(F.broadcast(before), ["shard", "range"])
        .select("row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shuffle the corpus into ``shards`` shards, write them, and list what each one holds.

    ``size`` is the text's UTF-8 bytes plus one, ``text_crc32`` its checksum
    (a null text counts as empty).  ``law`` says what is balanced: row counts.
    """
    dealt = shuffle_into_shards(read_documents(spark, data_dir), shards)
    sharded = written(dealt, "shards", compression="zstd", folders="shard")
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
