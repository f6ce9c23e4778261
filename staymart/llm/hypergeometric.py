"""Deal exact quotas out at random, by a tree of multivariate hypergeometric splits in built-in expressions.

If all blocks of all sources were shuffled together and cut into shards, the blocks of each source that fall into the
first half of the shards would follow the multivariate hypergeometric distribution. Drawing that split, and then
splitting each half again, gives the shards the make-up of a perfect global shuffle without performing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    call_function,
    ceil,
    col,
    collect_list,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from staymart.llm.corpus import let

_LEVELS_PER_STAGE = 6


def split_among_shards(
    quotas: DataFrame, sources: int, shards: int, seed: int
) -> DataFrame:
    """Split the quotas of ``sources`` sources among ``shards`` shards.

    ``quotas`` has a row per source with ``quota_so_far``, the sum of its quota and those of the sources before it.
    Returns ``shard``, ``source_no``, and the ``count`` of that source's draws, from its ``first``, that the shard
    gets, where that is not 0. The ranges of a source tile its quota, and shard totals differ by at most one.
    """
    running = sort_array(collect_list("quota_so_far"))
    nodes = quotas.agg(
        array_prepend(running, lit(0).cast("bigint")).alias("held")
    ).select(
        lit(0).cast("bigint").alias("low"),
        lit(shards).cast("bigint").alias("high"),
        "held",
        array_repeat(lit(0).cast("bigint"), sources + 1).alias("before"),
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, quotas.sparkSession.sparkContext.defaultParallelism),
                "low",
            )
        nodes = nodes.select(inline(_split_node(sources, seed)))

    def share(source_no: Column) -> Column:
        first, count = (
            col(totals)[source_no + 1] - col(totals)[source_no]
            for totals in ("before", "held")
        )
        return struct(
            source_no.alias("source_no"), first.alias("first"), count.alias("count")
        )

    shares = transform(
        F.slice("held", 1, sources), lambda _, source_no: share(source_no)
    )
    return nodes.select(col("low").alias("shard"), inline(shares)).filter("count > 0")


def sample_hypergeometric(
    total: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """How many of ``draws`` items, taken from ``total`` without replacement, are among the ``marked`` ones.

    Walks up the possible counts by the ratio of neighbouring probabilities, and takes the count whose log
    probability plus Gumbel noise is greatest. Counts that together are less likely than 1e-21 are skipped.
    """
    mean = draws * (marked / greatest(total, lit(1)))
    margin = 5 * sqrt(least(draws, marked))
    lowest = greatest(floor(mean - margin), draws + marked - total, lit(0))
    highest = least(ceil(mean + margin), draws, marked)

    def state(log_weight: Column, best: Column, choice: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"), best.alias("best"), choice.alias("choice")
        )

    def consider(so_far: Column, count: Column) -> Column:
        ratio = (
            (marked - count + 1)
            / count
            * (draws - count + 1)
            / (total - marked - draws + count)
        )
        log_weight = when(count > lowest, so_far.log_weight + log(ratio)).otherwise(0.0)
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / float(2**52)
        noisy = log_weight - log(-log(uniform))
        choice = when(noisy > so_far.best, count).otherwise(so_far.choice)
        return state(log_weight, greatest(noisy, so_far.best), choice)

    start = state(lit(0.0), lit(float("-inf")), lowest)
    return aggregate(sequence(lowest, highest), start, consider).choice


def _split_node(sources: int, seed: int) -> Column:
    """The two halves of a node, or a leaf itself.

    A node is the shards from ``low`` up to ``high``. ``held`` has the running totals, source by source, of its
    blocks, and ``before`` those of the blocks in all earlier shards.
    """
    low, high, held, before = map(col, ("low", "high", "held", "before"))
    middle = shiftright(low + high, 1)

    def node(*values: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("low", "high", "held", "before"))
            )
        )

    def halves(left: Column) -> Column:
        right = zip_with(held, left, lambda a, b: a - b)
        before_right = zip_with(before, left, lambda a, b: a + b)
        return array(
            node(low, middle, left, before), node(middle, high, right, before_right)
        )

    capacity = call_function("div", held[sources] * (middle - low), high - low)
    left = _sample_multivariate_hypergeometric(
        held, sources, capacity, xxhash64(lit(seed), low, high)
    )
    return when(high - low > 1, let(left, halves)).otherwise(
        array(node(low, high, held, before))
    )


def _sample_multivariate_hypergeometric(
    held: Column, sources: int, draws: Column, seed: Column
) -> Column:
    """The running totals, source by source, of ``draws`` blocks out of those whose running totals are ``held``.

    The totals are known at both ends. Each step draws the total halfway between every two known ones.
    """

    def refine(known: Column, width: Column) -> Column:
        def with_midpoint(drawn: Column, place: Column) -> Column:
            start, middle, end = (
                held[least((2 * place + step) * width, lit(sources))]
                for step in range(3)
            )
            between = known[place + 1] - drawn
            inside = sample_hypergeometric(
                end - start, middle - start, between, xxhash64(seed, width, place)
            )
            return when(
                place + 1 < size(known), array(drawn, drawn + inside)
            ).otherwise(array(drawn))

        return flatten(transform(known, with_midpoint))

    half_widths = lit(
        [2**level for level in reversed(range((sources - 1).bit_length()))]
    ).cast("array<int>")
    return F.slice(
        aggregate(half_widths, array(lit(0).cast("bigint"), draws), refine),
        1,
        sources + 1,
    )
