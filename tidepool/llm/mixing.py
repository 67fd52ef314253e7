"""Mixing sources to target weights, in blocks of equally many words.

The documents of each source are laid end to end in a seeded random order and cut into blocks of
``block_words`` words. The blocks of the mix are dealt to the sources by highest quotients
(Sainte-Lague: seat s of a source costs target / (2s - 1)), then each source's blocks to its
shards by the same rule, which gives every shard an integer quota. A shard takes all its blocks
as often as the quota allows and a run of blocks from a seeded starting point once more, so at most
the two documents at the ends of a run are cut.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.words import SEPARATORS, word_count

_P = "__mix_"


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """One row per source with a weight from ``cycle``, dealt in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return (
        docs.select(F.col(source_col).alias("source")).distinct()
        .withColumn("weight", F.element_at(values, ((F.row_number().over(order) - 1) % len(cycle) + 1).cast("int")))
    )


def fill_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: each source's part, by weight, of ``share`` times all words.

    No target exceeds ``max_repeats`` times its source's words; what a full source cannot take
    goes to the others by weight. With sources ordered by how early they fill up, the common level
    (words per unit of weight) is the largest of the levels that each possible set of full
    sources would leave. Sources without a positive weight get 0.
    """
    cap = F.col("source_size") * float(max_repeats)
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0.0)), F.lit(0.0))
    fills = Window.orderBy((cap / F.nullif(weight, F.lit(0.0))).asc_nulls_first(), F.col("source"))
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    usable_cap = F.when(weight > 0, cap).otherwise(F.lit(0.0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(usable_cap).over(before), F.lit(0.0))
    return (
        sources.withColumn(f"{_P}level", left / F.nullif(F.sum(weight).over(onwards), F.lit(0.0)))
        .withColumn(f"{_P}level", F.max(f"{_P}level").over(everything))
        .withColumn("target", F.coalesce(F.least(usable_cap, weight * F.col(f"{_P}level")), F.lit(0.0)))
        .drop(f"{_P}level")
    )


def apportion(parties: DataFrame, group: list[str], key: list[str], weight: str, seats: str, out: str) -> DataFrame:
    """Deal ``seats`` to the parties of each group by highest quotients weight / (2s - 1).

    Most seats are certain from proportions alone. Only those near the last winning quotient are
    compared, about two per party, so the work does not grow with the number of seats. Equal
    quotients go to the smaller key.
    """
    whole = Window.partitionBy(*group)
    margin = F.count(F.lit(1)).over(whole) / 2 + 1
    total = F.nullif(F.sum(weight).over(whole).cast("double"), F.lit(0.0))

    def round_at(n: Column) -> Column:
        return F.coalesce(F.floor(F.col(weight) * n / total + 0.5), F.lit(0)).cast("long")

    low, high, seat = f"{_P}low", f"{_P}high", f"{_P}seat"
    bounds = (
        parties.withColumn(low, round_at(F.greatest(F.col(seats) - margin, F.lit(0.0))))
        .withColumn(high, F.when(F.col(weight) > 0, round_at(F.col(seats) + margin) + 1).otherwise(0))
        .withColumn(f"{_P}open", F.col(seats) - F.sum(low).over(whole))
    )
    contested = F.when(F.col(high) > F.col(low), F.sequence(F.col(low) + 1, F.col(high)))
    ranking = Window.partitionBy(*group).orderBy(
        (F.col(weight) / (2 * F.col(seat) - 1)).desc_nulls_last(), *[F.col(k) for k in key])
    won = F.col(seat).isNotNull() & (F.col(f"{_P}rank") <= F.col(f"{_P}open"))
    return (
        bounds.withColumn(seat, F.explode_outer(contested))
        .withColumn(f"{_P}rank", F.row_number().over(ranking))
        .groupBy(*parties.columns)
        .agg((F.first(low) + F.sum(won.cast("long"))).alias(out))
    )


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 2,
                block_words: int = 64, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Every row of ``docs`` with the part of it that the mix takes.

    ``weights`` has ``source, weight``. Adds ``__mix_size`` (words), ``__mix_source_size``,
    ``__mix_target``, ``__mix_taken`` (words taken, repeats counted) and ``__mix_pieces``: the word
    ranges ``(first, last)`` taken, last excluded, one per copy. The same input and seed give the
    same mix.

    Null texts are empty, a null source is a source of its own, repeated rows are separate
    documents. All other columns pass through.
    """
    shards = 1 + math.isqrt(docs.count()) // 10  # as many as keep both a shard and the list of shards short
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = (
        docs.withColumn(f"{_P}size", word_count(F.col(text_col)))
        .withColumn(f"{_P}key", F.struct(F.col(source_col).alias("source")))  # structs compare null fields as equal
        .withColumn(f"{_P}place", place)
        .withColumn(f"{_P}shard", F.pmod(F.xxhash64(F.lit("shard"), F.col(f"{_P}place")), F.lit(shards)))
    )
    cells = sized.groupBy(f"{_P}key", f"{_P}shard").agg(F.sum(f"{_P}size").alias(f"{_P}cell_words"))
    sources = (
        cells.groupBy(f"{_P}key").agg(F.sum(f"{_P}cell_words").alias("source_size"))
        .select(f"{_P}key", F.col(f"{_P}key.source").alias("source"), "source_size")
        .join(weights.select(F.struct("source").alias(f"{_P}key"), "weight"), f"{_P}key", "left")
    )
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(fill_targets(sources, share, max_repeats).withColumn(f"{_P}blocks", blocks),
                       [], ["source"], "target", f"{_P}blocks", f"{_P}source_blocks")
    shares = apportion(
        cells.join(quotas.select(f"{_P}key", f"{_P}source_blocks", F.col("source_size").alias(f"{_P}source_size"),
                                 F.col("target").alias(f"{_P}target")), f"{_P}key"),
        [f"{_P}key"], [f"{_P}shard"], f"{_P}cell_words", f"{_P}source_blocks", f"{_P}quota")

    size, start, held = F.col(f"{_P}size"), F.col(f"{_P}start"), F.col(f"{_P}cell_words")
    n = F.greatest(F.round(held / block_words).cast("long"), F.lit(1))
    quota = F.least(F.col(f"{_P}quota"), max_repeats * n)
    begin = F.pmod(F.xxhash64(F.lit(seed), F.lit("run"), F.col(f"{_P}key"), F.col(f"{_P}shard")), n)

    def word_at(block: Column) -> Column:
        """Where a block begins: a shard's words are dealt evenly to its blocks, leaving no short one."""
        return F.floor(block * held / n)

    runs = (
        shares.withColumn(f"{_P}copies", F.floor(quota / n).cast("int"))
        .withColumn(f"{_P}from", word_at(begin))
        .withColumn(f"{_P}to", word_at(F.least(begin + quota % n, n)))
        .withColumn(f"{_P}wrapped", word_at(F.greatest(begin + quota % n - n, F.lit(0))))
    )
    order = Window.partitionBy(f"{_P}key", f"{_P}shard").orderBy(
        f"{_P}place", id_col, f"{_P}size", F.xxhash64(text_col)).rowsBetween(Window.unboundedPreceding, -1)

    def within(first: Column, last: Column) -> Column:
        """The words of this document inside a stretch of its shard."""
        return F.struct(F.greatest(first - start, F.lit(0)).cast("long").alias("first"),
                        F.least(last - start, size).cast("long").alias("last"))

    pieces = F.concat(
        F.array_repeat(F.struct(F.lit(0).cast("long").alias("first"), size.alias("last")), F.col(f"{_P}copies")),
        F.array(within(F.col(f"{_P}from"), F.col(f"{_P}to")), within(F.lit(0), F.col(f"{_P}wrapped"))))
    return (
        sized.withColumn(f"{_P}start", F.coalesce(F.sum(f"{_P}size").over(order), F.lit(0)))
        .join(runs, [f"{_P}key", f"{_P}shard"])
        .withColumn(f"{_P}pieces", F.filter(pieces, lambda p: p["last"] > p["first"]))
        .withColumn(f"{_P}taken", F.aggregate(f"{_P}pieces", F.lit(0).cast("long"),
                                              lambda total, p: total + p["last"] - p["first"]))
        .select(*docs.columns, *[f"{_P}{c}" for c in ("size", "source_size", "target", "taken", "pieces")])
    )


def mixed_documents(mix: DataFrame, text_col: str = "text") -> DataFrame:
    """The texts of a mix: one row per piece taken, with the columns the documents had.

    A piece that is a whole document keeps its text as it is; a cut one keeps the characters from
    its first word up to the word after its last.
    """
    columns = [c for c in mix.columns if not c.startswith(_P)]
    piece, text = F.col(f"{_P}piece"), F.col(text_col)
    spaced = F.split(F.ltrim(text, F.lit(SEPARATORS)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.array_join(F.slice(spaced, (piece["first"] + 1).cast("int"), (piece["last"] - piece["first"]).cast("int")), "")
    whole = (piece["first"] == 0) & (piece["last"] == F.col(f"{_P}size"))
    return (
        mix.withColumn(f"{_P}piece", F.explode(f"{_P}pieces"))
        .withColumn(text_col, F.when(whole, text).otherwise(cut))
        .select(*columns)
    )
