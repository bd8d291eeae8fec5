"""Exact co-occurrence counts for pairs that share two or more baskets, without self-joining large baskets.

Small baskets are expanded into all their pairs, a few hundred at most. For a large basket that is
quadratic in its size, and nearly all of those pairs occur nowhere else. Each member of a large
basket therefore uses the cheaper of two strategies, as in Chiba and Nishizeki's four-cycle listing
algorithm (SIAM J. Comput. 14, 1985):

- A *hub*, which is in at least as many large baskets as this one has members, is paired with the
  other members directly.
- Any other member is *deferred*: the basket is only added to its deferred list. Every basket on that
  list is larger than the list, so the list is shorter than the square root of the input row count.

The baskets in which both members of a pair are deferred are counted by intersecting their lists.
Pairs that co-occur only in such baskets are generated from the pairwise basket overlaps, and every
pair in an overlap belongs to the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.operators.joins import KeySample, lookup_join
from tillworks.operators.multisets import append
from tillworks.scratch import materialize_to_parquet
from tillworks.session import get_shuffle_partitions

MAX_SMALL_BASKET_SIZE = 32

_MEMBERS_PER_BLOCK = 256


def count_cooccurrences(
    df: DataFrame,
    basket_col: str,
    member_col: str,
    size_threshold: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Count co-occurrences for member pairs that share at least two baskets, ignoring nulls and duplicates.

    Returns `member_a` < `member_b`, `shared` (the number of baskets with both), and `baskets_a` and
    `baskets_b` (the number with each). Baskets with up to `size_threshold` rows are treated as
    small; the threshold affects only the execution strategy, never the result.
    """
    df = df.select(
        col(basket_col).alias("basket"), col(member_col).alias("member")
    ).dropna()
    key_sample = KeySample("member", df)
    small_baskets, large_entries = _split_by_size(df, size_threshold, key_sample)
    member_stats = materialize_to_parquet(
        _aggregate_member_stats(small_baskets, large_entries), "basket-members"
    )

    groups = append(
        large_entries.select(
            "basket", col("basket").alias("also_in"), "size", "member", "hub"
        ),
        _find_basket_overlaps(member_stats),
    )
    candidate_pairs = append(
        _generate_small_basket_pairs(small_baskets), _generate_hub_pairs(groups)
    )
    pairs = candidate_pairs.groupBy("member_a", "member_b").agg(
        F.sum("listed").alias("listed")
    )
    return _add_deferred_counts(pairs, member_stats, key_sample)


def _add_deferred_counts(
    pairs: DataFrame, member_stats: DataFrame, key_sample: KeySample
) -> DataFrame:
    """Add shared deferred baskets to the pair counts, keeping deferred lists only where signatures overlap."""

    def join_member_stats(df: DataFrame, side: str, *stat_cols: str) -> DataFrame:
        side_stats = member_stats.select(
            *(col(name).alias(f"{name}_{side}") for name in ("member", *stat_cols))
        )
        return lookup_join(df, side_stats, f"member_{side}", keys_like=key_sample)

    pairs = join_member_stats(pairs, "b", "baskets", "signature").filter(
        "listed >= 2 OR signature_b <> 0"
    )
    pairs = join_member_stats(pairs, "a", "baskets", "signature", "deferred")
    may_overlap = col("signature_a").bitwiseAND(col("signature_b")) != 0
    candidates = F.filter(
        "deferred_a",
        lambda basket: _signature_bit(basket).bitwiseAND(col("signature_b")) != 0,
    )
    pairs = pairs.filter((col("listed") >= 2) | may_overlap).withColumn(
        "deferred_a", when(may_overlap, candidates)
    )
    pairs = materialize_to_parquet(
        pairs.drop("signature_a", "signature_b"), "basket-pairs"
    )

    deferred_pairs = join_member_stats(
        pairs.filter("deferred_a IS NOT NULL"), "b", "deferred"
    )
    shared_count = col("listed") + array_size(
        array_intersect("deferred_a", "deferred_b")
    )
    pair_counts = append(
        pairs.filter("deferred_a IS NULL").withColumn("shared", col("listed")),
        deferred_pairs.withColumn("shared", shared_count)
        .filter("shared >= 2")
        .drop("deferred_b"),
    )
    return pair_counts.select(
        "member_a", "member_b", "shared", "baskets_a", "baskets_b"
    )


def _signature_bit(basket: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(basket), 64))


def _split_by_size(
    df: DataFrame, size_threshold: int, key_sample: KeySample
) -> tuple[DataFrame, DataFrame]:
    """Return the `members` of each small basket, and (`basket`, `size`, `member`, `hub`) rows for large ones."""
    sizes = df.groupBy("basket").agg(count("*").alias("size"))
    sized_df = lookup_join(
        df,
        materialize_to_parquet(
            sizes.filter(col("size") > size_threshold), "large-baskets"
        ),
        "basket",
    )

    # A group is a small basket or one member of a large one, so a single shuffle handles both without skew.
    is_large = col("size").isNotNull()
    groups = sized_df.groupBy(
        "basket", "size", when(is_large, col("member")).alias("member")
    )
    groups = materialize_to_parquet(
        groups.agg(sort_array(collect_set("member")).alias("members")), "baskets"
    )

    entries = groups.filter(is_large).drop("members")
    basket_counts = entries.groupBy("member").agg(count("*").alias("large_baskets"))
    entries = lookup_join(
        entries,
        basket_counts.filter(col("large_baskets") > size_threshold),
        "member",
        keys_like=key_sample,
    )
    is_hub = zeroifnull("large_baskets") >= col("size")
    return groups.filter(~is_large).select("members"), entries.withColumn("hub", is_hub)


def _aggregate_member_stats(
    small_baskets: DataFrame, large_entries: DataFrame
) -> DataFrame:
    """Return each `member` with its `baskets` count, `deferred` basket list and that list's 64-bit `signature`."""
    small_entries = small_baskets.select(explode("members").alias("member"))
    entries = append(small_entries, large_entries.select("member"))
    basket_counts = entries.groupBy("member").agg(count("*").alias("baskets"))
    deferred_lists = (
        large_entries.filter("NOT hub")
        .groupBy("member")
        .agg(
            collect_list("basket").alias("deferred"),
            bit_or(_signature_bit(col("basket"))).alias("signature"),
        )
    )
    return basket_counts.join(deferred_lists, "member", "left").fillna({"signature": 0})


def _find_basket_overlaps(member_stats: DataFrame) -> DataFrame:
    """Find basket pairs that share at least two deferred members and return those members, flagged as hubs."""
    entries = (
        member_stats.filter(array_size("deferred") >= 2)
        .withColumn("basket", explode("deferred"))
        .withColumn("also_in", explode("deferred"))
        .filter(col("basket") < col("also_in"))
        .select(struct("basket", "also_in").alias("overlap"), "member")
    )
    sizes = (
        entries.groupBy("overlap")
        .agg(count("*").alias("size"))
        .filter(col("size") >= 2)
    )
    sized_df = lookup_join(
        entries, materialize_to_parquet(sizes, "basket-overlaps"), "overlap", "inner"
    )
    return sized_df.select("overlap.*", "size", "member", lit(True).alias("hub"))


def _generate_small_basket_pairs(baskets: DataFrame) -> DataFrame:
    exploded_df = baskets.select(
        "members", posexplode("members").alias("place", "member_a")
    )
    remaining_members = F.slice("members", col("place") + 2, array_size("members"))
    return exploded_df.select(
        "member_a", explode(remaining_members).alias("member_b"), lit(1).alias("listed")
    )


def _generate_hub_pairs(groups: DataFrame) -> DataFrame:
    """Pair each hub of a large basket or an overlap with the other members, joining in hashed blocks.

    A pair from an overlap has `listed` set to 0, since the deferred lists already count those baskets.
    """
    join_keys = ["basket", "also_in", "block"]
    num_blocks = ceil(col("size") / _MEMBERS_PER_BLOCK)
    members = groups.withColumn("block", pmod(xxhash64("member"), num_blocks)).drop(
        "size"
    )
    hubs = groups.filter("hub").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    hubs = hubs.select(*join_keys, col("member").alias("partner"))

    # The join fans out, so fix the partition count to stop AQE from coalescing its small input partitions.
    hubs = hubs.repartition(get_shuffle_partitions(groups.sparkSession), *join_keys)
    pairs = hubs.join(members.hint("merge"), join_keys).filter(
        ~col("hub") | (col("partner") < col("member"))
    )
    return pairs.select(
        least("member", "partner").alias("member_a"),
        greatest("member", "partner").alias("member_b"),
        (col("basket") == col("also_in")).cast("int").alias("listed"),
    )
