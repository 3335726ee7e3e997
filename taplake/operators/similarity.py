"""An exact Jaccard similarity join that avoids comparing all pairs within a block.

Candidates come from prefix and positional filtering: two sets can only meet the threshold if they
share one of their rarest tokens, early enough in both to allow the required overlap (Xiao, Wang,
Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). A 64-bit signature
of each set then prunes most candidates before their tokens are fetched.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.operators.skew import null_safe_join
from taplake.workspace import materialize

# Tokens found in more sets than this are salted into tiles of about this size, one join key each.
SETS_PER_TILE = 2048


def assign_tile(member: Column | str, group_size: Column, tile_size: int) -> Column:
    """Hash a group member to one of the group's tiles (salt buckets)."""
    return F.pmod(F.xxhash64(member), F.ceil(group_size / tile_size))


def explode_tiles(group_size: Column, tile_size: int) -> Column:
    """Generate one row per tile for a group of ``group_size`` members."""
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.ceil(group_size / tile_size) - 1)
    )


def _parity_signature(tokens: Column) -> Column:
    """Compute a 64-bit signature by flipping one hashed bit per token.

    The Hamming distance of two signatures is at most the size of the sets' symmetric difference.
    """

    def flip_bit(bits: Column, token: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(token))
        )

    return F.aggregate(tokens, F.lit(0).cast("long"), flip_bit)


def _shared_tokens(sets: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return each set's tokens that also occur in another set of the same block.

    ``remain`` is the suffix length: the number of tokens in the set from this one onwards.
    Tokens are ordered by ascending frequency within their block, because a globally rare token,
    such as a town name, may not be selective within that town's block.
    """
    tokens = (
        sets.withColumns(
            {"size": F.size("tokens"), "bits": _parity_signature(F.col("tokens"))}
        )
        .withColumn("token", F.explode("tokens"))
        .select(
            "set_no", "size", "bits", F.xxhash64(*block_keys, "token").alias("token")
        )
    )
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("holders"))
    frequency_window = Window.partitionBy("set_no").orderBy(
        F.desc("holders"), F.desc("token")
    )
    shared_tokens = null_safe_join(
        tokens, token_counts.filter(F.col("holders") > 1), ["token"]
    )
    return shared_tokens.withColumn(
        "remain", F.row_number().over(frequency_window).cast("long")
    )


def _candidates(
    shared_tokens: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    num = threshold.numerator
    denom = threshold.denominator
    size = F.col("size").cast("long")
    suffix_length = F.col("remain")
    frequency = F.col("holders")

    def pack_set(name: str) -> Column:
        return F.struct(size.alias("size"), "set_no", "remain", "bits").alias(name)

    # The smaller set of a pair must share a larger fraction of its tokens, so its prefix is shorter.
    prefix_tokens = materialize(
        shared_tokens.filter(suffix_length * denom >= num * size)
    )
    smaller = prefix_tokens.filter(
        suffix_length * (denom + num) >= 2 * num * size
    ).select("token", pack_set("a"), explode_tiles(frequency, tile_size).alias("tile"))
    larger = prefix_tokens.select(
        "token",
        pack_set("b"),
        assign_tile("set_no", frequency, tile_size).alias("tile"),
    )
    a, b = F.col("a"), F.col("b")
    total_size = a["size"] + b["size"]
    positional_filter = (
        F.least(a["remain"], b["remain"]) * (denom + num) >= num * total_size
    )
    hamming_distance = F.bit_count(a["bits"].bitwiseXOR(b["bits"]))
    signature_filter = hamming_distance * (denom + num) <= (denom - num) * total_size
    return (
        smaller.join(larger, ["token", "tile"])
        .filter(signature_filter & positional_filter & (a < b))
        .select(a["set_no"].alias("set_a"), b["set_no"].alias("set_b"))
        .distinct()
    )


def find_similar_pairs(
    sets: DataFrame,
    block_keys: Sequence[str],
    threshold: Fraction,
    tile_size: int = SETS_PER_TILE,
) -> DataFrame:
    """Return all pairs of sets in the same block whose Jaccard ``similarity`` meets the threshold.

    ``sets`` has a unique ``set_no``, the ``block_keys`` and an array of distinct ``tokens``.
    It is read several times, so materialize it. Each pair is returned once, as the structs ``a``
    and ``b``, which hold ``set_no`` and any additional columns of the two sets.
    """
    passthrough_columns = [
        name for name in sets.columns if name not in (*block_keys, "tokens")
    ]

    def select_side(side: str) -> DataFrame:
        return sets.select(
            F.col("set_no").alias(f"set_{side}"),
            F.struct(*block_keys).alias(f"block_{side}"),
            F.col("tokens").alias(f"tokens_{side}"),
            F.struct(*passthrough_columns).alias(side),
        )

    candidates = _candidates(_shared_tokens(sets, block_keys), threshold, tile_size)
    pairs = null_safe_join(
        null_safe_join(candidates, select_side("a"), ["set_a"]),
        select_side("b"),
        ["set_b"],
    )
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
    total_size = F.size("tokens_a").cast("long") + F.size("tokens_b")
    num = threshold.numerator
    denom = threshold.denominator
    is_similar = (F.col("block_a") == F.col("block_b")) & (
        overlap * (denom + num) >= num * total_size
    )
    return pairs.filter(is_similar).select(
        "a", "b", (overlap / (total_size - overlap)).alias("similarity")
    )
