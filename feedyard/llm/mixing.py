"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), then normalised.  The exponent is
found by bisection: the largest that still reaches a target entropy, or the
smallest that repeats no source more than a limit.  The budget is the least
that lets every document pass at least once, so nothing is dropped.

To realise the weights, each source is dealt by hash into ``BLOCKS`` blocks.
Every pass over a source takes its blocks in a new permutation; the last pass
ends with the block that fills the source's budget.  Only token sums of blocks
are ordered and added up, never documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.session import read_table, reliable_checkpoint, written

BLOCKS = 1024
MAX_REPEATS = 2.0
#: Source tables up to this many rows (about 10 MB) are sent to every task.
SMALL_SOURCES = 100_000
#: Scripts that don't part words by blanks.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
TOKEN = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED}]]++|[{UNSPACED}]|\p{{N}}{{1,3}}|[^\s\p{{L}}\p{{M}}\p{{N}}]++"
HALVINGS = 4  # halvings of the exponent's range decided by one job


def n_tokens(text: Column) -> Column:
    """Tokens of a text: words, up to three digits, marks, and single characters of scripts without blanks.

    Null texts have none.
    """
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def _bisect(totals: DataFrame, measure, holds, rounds: int = 8) -> tuple[float, float]:
    """Neighbouring exponents where ``holds`` of the measure is false (below) and true (above)."""
    low, high = 0.0, 1.0
    for _ in range(rounds):
        parts = 1 << HALVINGS
        tries = [low + (high - low) * i / parts for i in range(1, parts)]
        found = totals.agg(*[measure(x).alias(f"x{i}") for i, x in enumerate(tries)]).first()
        below = sum(not holds(value) for value in found)
        low, high = ([low] + tries)[below], (tries + [high])[below]
    return low, high


def exponent(totals: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> float:
    """Exponent for ``totals`` (``source, share``): flat enough for ``entropy`` nats, within ``max_repeats``.

    If both can't be had, the repetition limit wins.  Without sources it is 1.
    """
    p = F.col("share")
    if totals.isEmpty():
        return 1.0
    found = 0.0
    if entropy is not None:
        power = lambda x: F.pow(p, F.lit(x))
        # With weights q = p^x / S, the entropy is ln S - sum(p^x ln p^x) / S.
        measure = lambda x: F.log(F.sum(power(x))) - F.sum(power(x) * F.log(p) * x) / F.sum(power(x))
        found = _bisect(totals, measure, lambda h: h < entropy)[0]
        if totals.agg(measure(1.0)).first()[0] >= entropy:
            found = 1.0
    if max_repeats is not None:
        spread = totals.agg(F.max(p) / F.min(p)).first()[0]
        if spread > max_repeats:
            repeats = lambda x: F.max(F.pow(p, F.lit(x - 1))) / F.min(F.pow(p, F.lit(x - 1)))
            found = max(found, _bisect(totals, repeats, lambda r: r <= max_repeats)[1])
    return found


def _permuted(block: Column, turn: Column, source: Column, seed: int) -> Column:
    """Place of a block in a pass's order: an odd factor and an offset permute a power of two."""
    factor = F.xxhash64(source, turn, F.lit(seed)).bitwiseOR(F.lit(1)) % BLOCKS
    return F.pmod(block * factor + F.xxhash64(turn, source, F.lit(seed + 1)) % BLOCKS, F.lit(BLOCKS))


def mixed(
    docs: DataFrame,
    max_repeats: float | None = MAX_REPEATS,
    entropy: float | None = None,
    seed: int = 7,
    tokens: Column | None = None,
) -> DataFrame:
    """Rows of ``docs`` as often as their source's weight asks, each at least once.

    Adds ``_pass`` (from 0), ``_order`` (0 to 1: reading in this order keeps the
    weights throughout), ``_weight`` of the source and ``_tokens``.  A null
    source is a source of its own.  ``tokens`` is the token count of a row; without
    it, the words, numbers and marks of its text are counted.  Every row counts as one
    token at least.  Columns of ``docs`` with the names of added ones are replaced.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    tokens = F.greatest((n_tokens(F.col("text")) if tokens is None else tokens).cast("long"), F.lit(1))
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))
    sized = docs.select(source.alias("s"), block.alias("block"), tokens.alias("n"))
    blocks = reliable_checkpoint(sized.groupBy("s", "block").agg(F.sum("n").alias("n")))
    sums = blocks.groupBy("s").agg(F.sum("n").alias("n"))
    total = sums.agg(F.sum("n")).first()[0] or 1
    shares = reliable_checkpoint(sums.select("s", "n", (F.col("n") / total).alias("share")))
    x = exponent(shares, max_repeats, entropy)
    flattest, norm = shares.agg(F.min(F.pow("share", F.lit(x - 1))), F.sum(F.pow("share", F.lit(x)))).first()
    passes = F.pow("share", F.lit(x - 1)) / F.lit(flattest or 1.0)
    weights = shares.select("s", "n", passes.alias("passes"), (F.pow("share", F.lit(x)) / F.lit(norm or 1.0)).alias("weight"))

    # The last, partial pass takes blocks in its order until the budget is filled.
    last = blocks.withColumnRenamed("n", "in_block").join(weights, "s").withColumn("turn", F.floor("passes"))
    placed = last.withColumn("place", _permuted(F.col("block"), F.col("turn"), F.col("s"), seed))
    upto = F.sum("in_block").over(Window.partitionBy("s").orderBy("place"))
    filled = placed.withColumn("open", upto - F.col("in_block") / 2 <= (F.col("passes") - F.col("turn")) * F.col("n"))
    plan = filled.groupBy("s", "turn", "passes", "weight").agg(
        F.coalesce(F.max(F.when(F.col("open"), F.col("place"))), F.lit(-1)).alias("until")
    )
    plan = reliable_checkpoint(plan)
    small = plan.count() <= SMALL_SOURCES

    # The document stays whole in one column, so none of its names can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"), source.alias("own"), block.alias("block"), tokens.alias("tokens"))
    joined = rows.join(F.broadcast(plan) if small else plan, F.col("own") == F.col("s"))
    taken = joined.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("turn").cast("int"))))
    place = _permuted(F.col("block"), F.col("pass").cast("long"), F.col("s"), seed)
    taken = taken.withColumn("place", place).where((F.col("pass") < F.col("turn")) | (F.col("place") <= F.col("until")))
    within = F.pmod(F.xxhash64("row.doc_id", "pass"), F.lit(1 << 20)) / (1 << 20)
    order = (F.col("pass") + (F.col("place") + within) / BLOCKS) / F.col("passes")
    added = {"_pass": F.col("pass"), "_order": order, "_weight": F.col("weight"), "_tokens": F.col("tokens")}
    kept = [c for c in docs.columns if c not in added]
    return taken.select(*[F.col("row")[c].alias(c) for c in kept], *[c.alias(name) for name, c in added.items()])


def run_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training run reads, in which order, for the mixed weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", n_tokens(F.col("text")).alias("n_tokens"))
    # Counting takes most of the time, and the counts are needed twice.
    found = mixed(written(docs, "token_counts"), tokens=F.col("n_tokens"))
    return found.select(
        "doc_id",
        "source",
        F.col("_pass").alias("pass"),
        F.col("_order").alias("read_order"),
        F.col("_weight").alias("source_weight"),
        F.col("_tokens").alias("n_tokens"),
    )
