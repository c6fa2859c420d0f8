"""Random allocation of exact quotas to shards, using a tree of multivariate hypergeometric draws in Spark SQL.

Each tree node represents a range of shards and stores their block count per source. It samples the blocks for its
left child without replacement and assigns the rest to its right child. The per-shard counts are distributed as if
all blocks had been shuffled, but only counts are processed (Sanders et al., "Efficient Parallel Random Sampling",
2018). All randomness is derived by hashing the seed, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tillbook.llm.permutation import integer_divide
from tillbook.session import get_shuffle_partitions

# Outcomes more than _MAX_STDDEVS * (stddev + 1) from the mean have a probability below 2^-53.
_MAX_STDDEVS = 12
_LEVELS_PER_STAGE = 5


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement from a `population` with `successes`.

    Uses the Gumbel-max trick, computing each outcome's log weight from its probability ratio to the previous outcome.
    """
    p = successes / greatest(population, lit(1))
    margin = _MAX_STDDEVS * (sqrt(draws * p * (1 - p)) + 1)
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(draws * p - margin)
    )
    upper_bound = least(successes, draws, ceil(draws * p + margin))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        best = greatest(
            acc["best"], make_candidate(acc["log_weight"] - log(-log(uniform)), k)
        )
        next_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return make_state(acc["log_weight"] + log(next_ratio), best)

    initial_state = make_state(
        lit(0.0), make_candidate(lit(float("-inf")), lower_bound)
    )
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda acc: acc["best"]["outcome"],
    )


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample `draws` items without replacement from categories of sizes `counts`. Return the count per category."""

    def make_state(population: Column, to_draw: Column, taken: Column) -> Column:
        return struct(
            population.alias("population"),
            to_draw.alias("to_draw"),
            taken.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(n: Column) -> Column:
            return make_state(
                acc["population"] - count,
                acc["to_draw"] - n,
                concat(acc["taken"], array(n)),
            )

        n_sampled = hypergeometric(
            acc["population"], count, acc["to_draw"], xxhash64(seed, size(acc["taken"]))
        )
        return transform(array(n_sampled), update_state)[0]

    initial_state = make_state(
        _array_sum(counts), draws.cast("long"), array().cast("array<long>")
    )
    return aggregate(counts, initial_state, sample_category, lambda acc: acc["taken"])


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split a single row's `counts` array into allocations per `shard` and `kind` (the array index).

    Each allocation is a range of `count` items starting at offset `first`. The ranges are disjoint and cover each
    quota. Shard totals differ by at most one.
    """

    def make_node(
        shard: Column, width: Column, counts: Column, offsets: Column
    ) -> Column:
        return struct(
            shard.alias("shard"),
            width.alias("width"),
            counts.alias("counts"),
            offsets.alias("firsts"),
        )

    shard, width, counts, offsets, left = map(
        col, ("shard", "width", "counts", "firsts", "left")
    )
    left_width = integer_divide(width + 1, 2)
    node_seed = xxhash64(lit(seed), shard, width)
    left_counts = multivariate_hypergeometric(
        counts, integer_divide(_array_sum(counts) * left_width, width), node_seed
    )
    right_counts = zip_with(counts, left, lambda count, left_count: count - left_count)
    right_offsets = zip_with(
        offsets, left, lambda offset, left_count: offset + left_count
    )
    children = array(
        make_node(shard, left_width, left, offsets),
        make_node(shard + left_width, width - left_width, right_counts, right_offsets),
    )

    zero = lit(0).cast("long")
    nodes = quotas.select(
        inline(
            array(
                make_node(
                    zero, zero + n_shards, counts, transform(counts, lambda _: zero)
                )
            )
        )
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("left", left_counts)
            .select(inline(children))
            .where(width > 0)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, get_shuffle_partitions(quotas.sparkSession)), "shard"
            )
    allocations = nodes.select(
        shard.cast("int"), offsets, posexplode(counts).alias("kind", "count")
    ).where("count > 0")
    return allocations.select(
        "shard", "kind", offsets[col("kind")].alias("first"), "count"
    )
