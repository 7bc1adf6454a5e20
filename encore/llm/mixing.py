"""Mixing sources to target weights by temperature, with DataFrame functions only.

A source's weight is its token share to the power of an exponent: 1 keeps the
natural mix, 0 makes all sources equal.  The exponent is found by narrowing a
bracket until the mix meets a target entropy or repetition limit.

The budget is the smallest that uses every document: the least favoured source
is read once, the others as often as their weight asks.  Each pass over a source
reads its blocks of documents in a new random order.  A last, partial pass reads
whole blocks until the budget is reached and cuts the block in which it ends.

Only totals of sources and blocks are ordered, plus one block of each source,
so a source that holds a third of all rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import stable

BLOCK_TOKENS = 1_000_000
MAX_BLOCKS = 65_536  # of one source; larger sources get larger blocks
BROADCAST_ROWS = 100_000
_GRID = 32


def _uniform(*columns) -> Column:
    """A repeatable random number from 0 to 1 (exclusive) for the values of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _sent_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a table of up to ``BROADCAST_ROWS`` narrow rows, so that documents need no shuffle by source."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _exponent(shares: DataFrame, entropy: float | None, max_repeats: float | None) -> float:
    """The largest exponent up to 1 with at least ``entropy`` nats, or the smallest from 0 within ``max_repeats``.

    Every pass tries ``_GRID`` exponents inside the bracket at once.
    """
    low, high = 0.0, 1.0
    for _ in range(4):
        step = (high - low) / _GRID
        grid = F.explode(F.array(*[F.lit(low + i * step) for i in range(_GRID + 1)]))
        weight = F.pow("share", F.col("x"))
        tried = (shares.select("share", grid.alias("x")).groupBy("x")
                 .agg(F.sum(weight).alias("z"), F.sum(weight * F.ln("share")).alias("zl"),
                      F.max(F.pow("share", F.col("x") - 1)).alias("most"), F.min(F.pow("share", F.col("x") - 1)).alias("least"))
                 .select("x", (F.ln("z") - F.col("x") * F.col("zl") / F.col("z")).alias("entropy"),
                         (F.col("most") / F.col("least")).alias("repeats")).orderBy("x").collect())
        if entropy is not None:
            good = [r.x for r in tried if r.entropy >= entropy]
            low = max(good, default=0.0)
            high = min(1.0, low + step)
        else:
            good = [r.x for r in tried if r.repeats <= max_repeats]
            high = min(good, default=1.0)
            low = max(0.0, high - step)
    return low if entropy is not None else high


def source_plan(sizes: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> DataFrame:
    """``source, tokens, weight, passes`` from one row of ``source, tokens`` per source.

    Give one target: ``entropy`` in nats (out of reach: the nearest mix), or
    ``max_repeats`` (1 or more), how often a document may be read.  ``weight``
    sums to 1; ``passes`` is at least 1.  Sources without tokens have weight 0
    and one pass.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either an entropy or a repetition limit")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    shares = stable(sizes.withColumn("share", F.col("tokens") / F.lit(float(total))))
    x = _exponent(shares.where("tokens > 0"), entropy, max_repeats)
    bounds = (shares.where("tokens > 0")
              .agg(F.sum(F.pow("share", F.lit(x))), F.min(F.pow("share", F.lit(x - 1)))).first())
    z, least = bounds[0] or 1.0, bounds[1] or 1.0
    some = F.col("tokens") > 0
    return shares.select("source", "tokens", F.when(some, F.pow("share", F.lit(x)) / z).otherwise(0.0).alias("weight"),
                         F.when(some, F.greatest(F.lit(1.0), F.pow("share", F.lit(x - 1)) / least)).otherwise(1.0)
                         .alias("passes"))


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                entropy: float | None = None, max_repeats: float | None = None, seed: int = 17) -> DataFrame:
    """``docs`` repeated to the mix, with ``mix_tokens``, ``mix_pass`` and ``mix_position``.

    Sorting by ``mix_position`` (0 to 1) interleaves all sources in proportion.
    Every row comes at least once.  Tokens are words between white space.  Null
    sources form one source; null and empty texts have no tokens and come once
    in every full pass.  Repeated rows are separate rows.  An empty table gives
    an empty result.  Clashing names among the new columns raise an error.
    """
    taken = {"mix_tokens", "mix_pass", "mix_position"} & set(docs.columns)
    if taken:
        raise ValueError(f"the table already has columns {sorted(taken)}")
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    tokens = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\s]+")), F.lit(0)).cast("bigint")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(row, source.alias("source"), tokens.alias("tokens"),
                        _uniform(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
    plan = stable(source_plan(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), entropy, max_repeats))
    blocks = F.least(F.lit(MAX_BLOCKS), F.greatest(F.lit(1), F.ceil(F.col("total") / BLOCK_TOKENS)))
    plan = plan.select("source", F.col("tokens").alias("total"), "passes", F.floor("passes").alias("full"))
    dealt = (sized.join(_sent_if_small(plan.withColumn("blocks", blocks)), "source")
             .withColumn("block", F.floor(F.col("draw") * F.col("blocks"))))

    # Where the partial pass ends: whole blocks in their order, up to the budget that is left.
    place = _uniform(F.lit(seed), F.col("source"), F.col("block"), F.col("mix_pass"))
    before = Window.partitionBy("source").orderBy("place", "block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (dealt.groupBy("source", "block", "total", "passes", "full").agg(F.sum("tokens").alias("size"))
            .withColumn("mix_pass", F.col("full")).withColumn("place", place)
            .withColumn("room", (F.col("passes") - F.col("full")) * F.col("total")
                        - F.coalesce(F.sum("size").over(before), F.lit(0)))
            .where("room > 0").select("source", "block", "room", (F.col("size") > F.col("room")).alias("cut")))
    dealt = dealt.join(_sent_if_small(stable(ends)), ["source", "block"], "left")
    so_far = Window.partitionBy("source", "block").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    cut = (dealt.where("cut").withColumn("read", F.sum("tokens").over(so_far))
           .where("tokens > 0 AND read <= room").drop("read").withColumn("mix_pass", F.col("full")))
    last = F.when(F.expr("tokens > 0 AND NOT cut"), F.col("full")).otherwise(F.col("full") - 1)
    read = dealt.withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).unionByName(cut)
    inside = (place + F.col("draw") / F.col("blocks")) / (1 + 1 / F.col("blocks"))
    return read.select("row.*", F.col("tokens").alias("mix_tokens"), F.col("mix_pass").cast("int").alias("mix_pass"),
                       ((F.col("mix_pass") + inside) / F.ceil("passes")).alias("mix_position"))
