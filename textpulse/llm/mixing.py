"""Mix sources by temperature: small sources get more weight than their size, within a limit.

A source with share p of all tokens gets weight p**a, normalised. The exponent a is bisected to
meet a limit on repetition or a target entropy of the weights; 1 keeps the shares, 0 gives all
sources the same. The budget is the smallest that reads every document at least once.

Each source's documents lie in blocks. A pass reads all blocks in an order of its own, and the
last pass stops at the block where the source's budget ends, so sources meet their weights to
within half a block. Within its block's stretch of the stream each document has a place of its own,
so sources alternate finely however large the blocks are. Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 128
MOST_REPEATS = 2.0
HALVINGS, AT_ONCE = 24, 4


def token_estimate(text: Column) -> Column:
    """Words of the text: runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def bisect_exponent(shares: DataFrame, most_repeats: float | None, entropy: float | None) -> float:
    """The exponent in 0..1 at which the weights meet the limits, nearest to the aim.

    ``shares`` has a positive column ``p`` per source. With ``most_repeats`` the smallest exponent
    that keeps within it; with ``entropy`` (in nats) the largest that reaches it. Each pass over
    the sources evaluates the next four halvings together.
    """
    low, high = 0.0, 1.0
    if most_repeats is None and entropy is None:
        return high
    for _ in range(HALVINGS // AT_ONCE):
        grid = [low + (high - low) * k / 2**AT_ONCE for k in range(2**AT_ONCE + 1)]
        sums = []
        for a in grid:
            q = F.pow("p", F.lit(a))
            sums += [F.sum(q), F.sum(q * F.log(q)), F.max(q / F.col("p")) / F.min(q / F.col("p"))]
        found = shares.agg(*[c.alias(f"c{i}") for i, c in enumerate(sums)]).first()
        if found[0] is None:
            return high
        values = [found[3 * k : 3 * k + 3] for k in range(len(grid))]
        if most_repeats is not None:
            met = [repeats <= most_repeats * (1 + 1e-9) for _, _, repeats in values]
        else:
            met = [_entropy(total, weighted) < entropy for total, weighted, _ in values]
        first = met.index(True) if True in met else len(grid) - 1
        low, high = grid[max(0, first - 1)], grid[first]
    return high


def _entropy(total: float, weighted: float) -> float:
    from math import log

    return log(total) - weighted / total


def mix_sources(docs: DataFrame, most_repeats: float | None = MOST_REPEATS, entropy: float | None = None, seed: int = 1) -> DataFrame:
    """The documents as a training stream whose sources have their tempered weights.

    Every row comes at least once and, with ``most_repeats``, at most that often (rounded up).
    Adds ``mix_pass`` (0, 1, ...) and ``mix_position`` (0 to 1): read in order of position, the
    stream holds the sources in their weights all along. A NULL source is a source of its own, and
    documents without words are read once. Existing columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("mix_pass", "mix_position")]
    row = F.struct(*kept)
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sizes = docs.select(name.alias("name"), block.alias("block"), token_estimate(F.col("text")).alias("tokens")).groupBy("name", "block").agg(F.sum("tokens").alias("tokens"))
    sizes = sizes.cache()
    sources = sizes.groupBy("name").agg(F.sum("tokens").alias("whole"))
    everything = sources.agg(F.sum("whole")).first()[0] or 1
    shares = sources.where("whole > 0").select((F.col("whole") / everything).alias("p"))
    exponent = bisect_exponent(shares, most_repeats, entropy)
    least = shares.agg(F.min(F.pow("p", F.lit(exponent - 1)))).first()[0] or 1.0
    repeats = F.when(F.col("whole") > 0, F.greatest(F.lit(1.0), F.pow(F.col("whole") / everything, F.lit(exponent - 1)) / least)).otherwise(1.0)

    passes = sources.select("name", "whole", repeats.alias("repeats")).withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeats") - 1e-6).cast("int") - 1)))
    order = Window.partitionBy("name", "mix_pass").orderBy(F.xxhash64("name", "block", "mix_pass", F.lit(seed)), "block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("tokens").over(order), F.lit(0)) + F.col("mix_pass") * F.col("whole")
    budget = F.col("repeats") * F.col("whole")
    # where the block's stretch of the stream begins and how long it is; sources without words lie anywhere
    start = F.col("before") / F.greatest(budget, F.lit(1.0))
    length = F.when(F.col("whole") > 0, F.least("tokens", budget - F.col("before")) / budget).otherwise(1.0)
    plan = (
        passes.join(sizes, "name").withColumn("before", before)
        .where((F.col("mix_pass") == 0) | (F.col("before") + F.col("tokens") / 2 <= budget))
        .groupBy("name", "block").agg(F.collect_list(F.struct("mix_pass", start.alias("start"), length.alias("length"))).alias("turns"))
    )
    placed = docs.select(row.alias("row"), name.alias("name"), block.alias("block")).join(plan, ["name", "block"]).select("row", F.explode("turns").alias("turn"))
    own = F.pmod(F.xxhash64("row.doc_id", "turn.mix_pass", F.lit(seed)), F.lit(2**30)) / 2**30
    return placed.select("row.*", "turn.mix_pass", (F.col("turn.start") + own * F.col("turn.length")).alias("mix_position"))
