"""Distributes exact per-source quotas across shards, simulating a uniform shuffle of all blocks using only counts.

Each tree node holds a range of shards and their block count per source. The left child samples its
share of those blocks without replacement, which is a single multivariate hypergeometric draw, and the
right child gets the remainder. All sampling uses hash-based SQL expressions, so reruns are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# By Hoeffding's bound, outcomes more than this multiple of sqrt(draws) from the mean have probability below 1e-30.
_MAX_STD_DEVS = 6
# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_STAGE = 8


def _uniform(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes among `draws` items drawn without replacement, seeded by `key`.

    Uses weighted reservoir sampling: one pass selects each outcome with its share of the cumulative probability.
    That share is `1 / odds`, computed from the ratio of consecutive probabilities to avoid factorials.
    """
    mean = successes.cast("double") * draws / F.greatest(population, F.lit(1))
    max_deviation = _MAX_STD_DEVS * F.sqrt(F.least(successes, draws))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_sample(state: Column, outcome: Column) -> Column:
        probability_ratio = F.try_divide(
            (outcome + 1.0) * (population - successes - draws + outcome + 1),
            (successes - outcome).cast("double") * (draws - outcome),
        )
        chosen = F.when(_uniform(key, outcome) * state["odds"] < 1, outcome).otherwise(
            state["chosen"]
        )
        return F.struct(
            (1 + state["odds"] * probability_ratio).alias("odds"),
            chosen.alias("chosen"),
        )

    initial_state = F.struct(F.lit(1.0).alias("odds"), lower_bound.alias("chosen"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_sample
    )["chosen"]


def multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample per-category counts for `draws` items drawn without replacement. `counts` must sum to `population`."""

    def sample_category(state: Column, count: Column) -> Column:
        outcome = hypergeometric(
            state["rest"],
            count,
            state["wanted"],
            F.xxhash64(key, F.size(state["drawn"])),
        )
        # Transform a one-element array so the outcome is evaluated only once despite being used twice.
        return F.transform(
            F.array(outcome),
            lambda n_drawn: F.struct(
                (state["rest"] - count).alias("rest"),
                (state["wanted"] - n_drawn).alias("wanted"),
                F.concat(state["drawn"], F.array(n_drawn)).alias("drawn"),
            ),
        )[0]

    initial_state = F.struct(
        population.alias("rest"),
        draws.alias("wanted"),
        F.array().cast("array<bigint>").alias("drawn"),
    )
    return F.aggregate(counts, initial_state, sample_category)["drawn"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    nodes = nodes.selectExpr(
        "*",
        "shards div 2 AS left_shards",
        "blocks * (shards div 2) div shards AS left_blocks",
    )
    key = F.xxhash64(F.lit(seed), "shard", "shards")
    left_quotas = multivariate_hypergeometric(
        F.col("quotas"), F.col("blocks"), F.col("left_blocks"), key
    )
    children_expr = """inline(array(
        struct(shard, left_shards AS shards, left_blocks AS blocks, drawn AS quotas, firsts),
        struct(
            shard + left_shards AS shard, shards - left_shards AS shards, blocks - left_blocks AS blocks,
            zip_with(quotas, drawn, (all, gone) -> all - gone) AS quotas,
            zip_with(firsts, drawn, (first, gone) -> first + gone) AS firsts)))"""
    return (
        nodes.withColumn("drawn", left_quotas)
        .selectExpr(children_expr)
        .filter("shards > 0")
    )


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Expand (source_no, quota) into (source_no, block, shard) for blocks 0 to quota - 1 of each source.

    Each block is assigned to exactly one shard, and shard sizes differ by at most one block.
    """
    sources = quotas.agg(
        F.expr("sort_array(collect_list(struct(source_no, quota))) AS sources")
    )
    nodes = sources.selectExpr(
        "0L AS shard",
        f"{shards}L AS shards",
        "aggregate(sources.quota, 0L, (total, quota) -> total + quota) AS blocks",
        "sources.quota AS quotas",
        "array_repeat(0L, size(sources)) AS firsts",
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(1 << _LEVELS_PER_STAGE, "shard")
        nodes = _split_nodes(nodes, seed)
    leaves = nodes.selectExpr(
        "shard", "posexplode(arrays_zip(firsts, quotas)) AS (source_no, share)"
    )
    return leaves.filter("share.quotas > 0").selectExpr(
        "source_no",
        "explode(sequence(share.firsts, share.firsts + share.quotas - 1)) AS block",
        "shard",
    )
