"""A uniform random shuffle into shards of exact size, with one exchange and no global sort.

Under a uniform permutation, the row counts sent from each partition to each target follow a
multivariate hypergeometric distribution. This communication matrix is sampled first. Each
partition then permutes its rows and splits them according to its row of the matrix, and each
target permutes the rows it receives (Gustedt, "Randomized permutations in a coarse grained
parallel environment", 2003).

A target is a *cell*, a range of slots within one shard, so no task has to hold a whole shard.
All steps, including sampling, use column expressions.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.binding import array_literal, let
from taplake.workspace import materialize, stage

_RANK_BITS = (
    33  # Bits that monotonically_increasing_id() uses for the row index in a partition.
)


def _sum_counts(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def sample_hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement.

    Uses weighted reservoir sampling over the possible outcomes. Outcomes more than ten standard
    deviations from the mean are skipped because their probability is below double precision.
    """
    mean = draws.cast("double") * successes / F.greatest(successes + failures, F.lit(1))
    margin = 10 * F.sqrt(mean) + 20
    low = F.greatest(F.lit(0), draws - failures, F.floor(mean - margin))
    high = F.least(draws, successes, F.ceil(mean + margin))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        x = outcome.cast("double")
        pmf_ratio = x * (failures - draws + x) / ((successes - x + 1) * (draws - x + 1))
        total_weight = 1 + state["seen"] * pmf_ratio
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / 2.0**53
        sample = F.when(uniform * total_weight < 1, outcome).otherwise(state["pick"])
        return F.struct(total_weight.alias("seen"), sample.alias("pick"))

    initial_state = F.struct(
        F.lit(0.0).alias("seen"), F.lit(0).cast("bigint").alias("pick")
    )
    return F.aggregate(F.sequence(low, high), initial_state, update_reservoir)["pick"]


def _sample_multivariate_hypergeometric(
    capacities: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``draws`` rows go to each cell, given the remaining capacities."""

    def make_state(capacity_left: Column, draws_left: Column, counts: Column) -> Column:
        return F.struct(
            capacity_left.alias("room"),
            draws_left.alias("draws"),
            counts.alias("taken"),
        )

    def sample_cell(state: Column, capacity: Column) -> Column:
        remaining = state["room"] - capacity
        cell_seed = F.xxhash64(seed, F.size(state["taken"]))
        return let(
            sample_hypergeometric(capacity, remaining, state["draws"], cell_seed),
            lambda n: make_state(
                remaining, state["draws"] - n, F.array_append(state["taken"], n)
            ),
        )

    initial_state = make_state(
        _sum_counts(capacities), draws, F.array().cast("array<bigint>")
    )
    return F.aggregate(capacities, initial_state, sample_cell)["taken"]


def sample_communication_matrix(
    spark: SparkSession, partition_sizes: list[int], cell_sizes: list[int], seed: int
) -> DataFrame:
    """Sample the ``count`` of rows each ``partition`` sends to each ``cell``, omitting zeros.

    Partitions are split in half recursively. The first half samples its share of each cell's
    capacity and the second gets the remainder. The two halves are then independent and are
    sampled in parallel.
    """
    groups = spark.range(1, numPartitions=1).select(
        F.col("id").alias("partition"),
        array_literal(partition_sizes, "array<bigint>").alias("sizes"),
        array_literal(cell_sizes, "array<bigint>").alias("room"),
    )
    for level in reversed(range((len(partition_sizes) - 1).bit_length())):
        half = 1 << level
        left_sizes = F.slice("sizes", 1, half)
        right_sizes = F.slice("sizes", half + 1, half)
        group_seed = F.xxhash64(F.lit(seed), F.lit(level), "partition")
        left_counts = _sample_multivariate_hypergeometric(
            F.col("room"), _sum_counts(left_sizes), group_seed
        )
        right_counts = F.zip_with(
            "room", "taken", lambda capacity, used: capacity - used
        )
        halves = F.stack(
            F.lit(2),
            "partition",
            left_sizes,
            "taken",
            F.col("partition") + half,
            right_sizes,
            right_counts,
        )
        groups = (
            groups.repartition(math.ceil(len(partition_sizes) / (2 * half)))
            .withColumn("taken", left_counts)
            .select(halves.alias("partition", "sizes", "room"))
            .filter(F.size("sizes") > 0)
        )
    counts = groups.select("partition", F.posexplode("room").alias("cell", "count"))
    return counts.filter(F.col("count") > 0)


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _cells(num_rows: int, shards: int, cells_per_shard: int) -> list[dict]:
    return [
        {"shard": shard, "first_slot": first_slot, "size": size}
        for shard, shard_size in enumerate(_split_evenly(num_rows, shards))
        for sizes in [_split_evenly(shard_size, cells_per_shard)]
        for first_slot, size in zip(accumulate(sizes, initial=0), sizes)
    ]


def _build_routing_table(matrix: DataFrame, tile_bits: int) -> DataFrame:
    """Map ``ticket`` ranges to cells, with one row per overlapped tile for a binned range join."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("partition").orderBy("cell")
    )
    last = F.shiftleft("partition", _RANK_BITS) + cumulative_count - 1
    ranges = matrix.select(
        "cell", (last - F.col("count") + 1).alias("first"), last.alias("last")
    )
    tiles = F.sequence(
        F.shiftright("first", tile_bits), F.shiftright("last", tile_bits)
    )
    return ranges.withColumn("tile", F.explode(tiles))


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, tasks: int | None = None
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot``, uniformly at random.

    Shard sizes differ by at most one row. ``tasks`` sets the approximate number of both
    partitions and cells, and defaults to ``spark.sql.shuffle.partitions``. The result is
    deterministic for the same seed, rows and partitioning.

    Assignment ignores column values, so nulls, long texts, ties and duplicate rows each get their
    own slot. Existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.
    """
    spark = df.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def random_sort_key(salt: str, row_id: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), row_id)

    # "ticket" is a row id that encodes the partition and the rank within it. Materialize it so
    # that it survives executor loss.
    permuted = materialize(
        df.drop("shard", "slot")
        .coalesce(tasks)
        .select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("arrival")
        )
        .sortWithinPartitions(random_sort_key("send", F.col("arrival")))
        .select("row", F.monotonically_increasing_id().alias("ticket"))
    )
    row_counts = dict(
        permuted.groupBy(F.shiftright("ticket", _RANK_BITS)).count().collect()
    )
    sizes = [
        row_counts.get(partition, 0)
        for partition in range(max(row_counts, default=0) + 1)
    ]
    cells = _cells(sum(sizes), shards, math.ceil(tasks / shards))
    matrix = sample_communication_matrix(
        spark, sizes, [cell["size"] for cell in cells], seed
    )

    tile_bits = (sum(sizes) // (len(sizes) * len(cells))).bit_length()
    routes = stage(_build_routing_table(matrix, tile_bits), "routes")
    tiled = permuted.withColumn("tile", F.shiftright("ticket", tile_bits))
    routed = tiled.join(routes, "tile").filter("ticket BETWEEN first AND last")

    cell = array_literal(cells, "array<struct<shard: int, first_slot: bigint>>")[
        F.col("cell")
    ]
    cell_window = Window.partitionBy("cell").orderBy(
        random_sort_key("receive", F.col("ticket")), "ticket"
    )
    slot = cell["first_slot"] + F.row_number().over(cell_window) - 1
    sharded = routed.select("row", cell["shard"].alias("shard"), slot.alias("slot"))
    return sharded.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard with each file sorted by slot."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
