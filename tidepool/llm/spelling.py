"""Spelling variants: words one edit apart, found by walking all words through a trie at once.

The trie is a table of edges. A state is a word on its way: the letters still to come, the node it has reached
and the edits made so far. Each round joins all states with the edges of their nodes; a state may go on along its
next letter, or once insert, delete or replace one. States that end in a word with one edit are its neighbours.

Every word starts in the middle, at the node of its first half, which finds the edits in its second half. The
others are found by the same walk through the trie of the reversed words. So no state begins at the root,
where all words would meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import materialize


def _letters(words: DataFrame) -> DataFrame:
    """``word``, its ``side`` of the trie (``>`` forwards, ``<`` backwards), its ``letters`` in that order, and where it starts."""
    half = F.floor(F.length("word") / 2)
    return words.select("word", F.explode(F.array(
        F.struct(F.lit(">").alias("side"), F.col("word").alias("letters"), half.alias("start")),
        F.struct(F.lit("<").alias("side"), F.reverse("word").alias("letters"), (F.length("word") - half).alias("start")))).alias("s")
    ).select("word", "s.*")


def trie_edges(words: DataFrame, depth: int = 48) -> DataFrame:
    """Edges ``node, label, child, target, after`` of the forward and the backward trie, as far as states get there.

    A node is a beginning that several words share, of at most ``depth`` letters. Edges between nodes have one letter, and
    ``after`` lists the letters that can follow it (a space: the end of a word). What a word has of its own is a
    single edge with all its remaining letters that leads to the word, ``target``.
    """
    letters = _letters(words).withColumn("low", F.greatest(F.least("start", F.lit(depth)) - 1, F.lit(0)).cast("int"))
    beginnings = letters.select(
        F.xxhash64("word").alias("id"), "letters", F.explode(F.sequence("low", F.least(F.length("letters"), F.lit(depth)))).alias("n"), "side",
    ).select("id", F.concat("side", F.substring("letters", F.lit(1), F.col("n"))).alias("node"), (F.col("n") == F.length("letters")).alias("whole"))
    nodes = materialize(beginnings.groupBy("node").agg(
        F.count(F.lit(1)).alias("held"), F.min("id").alias("id"), F.max("whole").alias("whole")), "trie-nodes")
    shared, nothing = nodes.where("held > 1"), F.lit(None).cast("string")
    parent = F.expr("left(node, length(node) - 1)")
    inner = shared.where(F.length("node") > 1).select(parent.alias("node"), F.right("node", F.lit(1)).alias("label"), F.col("node").alias("child"), nothing.alias("target"))
    ends = shared.where("whole").select(
        "node", F.lit("").alias("label"), nothing.alias("child"),
        F.when(F.col("node").startswith(">"), F.expr("substring(node, 2)")).otherwise(F.reverse(F.expr("substring(node, 2)"))).alias("target"))
    # Longer words join a beginning only at more letters, so a word can be alone, then share a beginning and be alone again.
    alone = nodes.where("held = 1").groupBy("id", F.left("node", F.lit(1)).alias("side")).agg(F.collect_list(F.length("node") - 1).alias("lengths"))
    branches = letters.withColumn("id", F.xxhash64("word")).join(alone, ["id", "side"]).withColumn(
        "n", F.explode(F.expr("filter(lengths, n -> n > low AND NOT array_contains(lengths, n - 1))"))).select(
        F.concat("side", F.substring("letters", F.lit(1), F.col("n") - 1)).alias("node"), F.expr("substring(letters, n)").alias("label"),
        nothing.alias("child"), F.col("word").alias("target"))
    deep = letters.where(F.length("letters") > depth).withColumn("node", F.concat("side", F.left("letters", F.lit(depth)))).join(
        shared.select("node"), "node").select("node", F.expr(f"substring(letters, {depth + 1})").alias("label"), nothing.alias("child"), F.col("word").alias("target"))
    edges = materialize(inner.union(ends).union(branches).union(deep), "trie-branches")
    after = edges.groupBy(F.col("node").alias("child")).agg(F.concat_ws("", F.collect_set(_next("label"))).alias("after"))
    return edges.join(after, "child", "left").select("node", "label", "child", "target", "after")


def _next(letters: str) -> Column:
    """The first letter, or a space where there is none."""
    return F.when(F.col(letters) == "", " ").otherwise(F.left(letters, F.lit(1)))


def near_words(words: DataFrame, depth: int = 48) -> DataFrame:
    """``word, near``: all pairs of different words, both ways round, that one inserted, deleted or replaced letter turns into each other."""
    edges = materialize(trie_edges(words, depth), "trie-edges")
    first = F.least("start", F.lit(depth)).cast("int")
    states = _letters(words).select(
        "word", F.expr(f"substring(letters, least(start, {depth}) + 1)").alias("rest"),
        F.concat("side", F.substring("letters", F.lit(1), first)).alias("node"), F.lit(0).alias("edits"))

    def move(letters_used: int, edits: int) -> Column:
        return F.struct(F.substring("rest", F.lit(letters_used + 1), F.length("rest")).alias("rest"), F.col("child").alias("node"), F.lit(edits).alias("edits"))

    follows, edited = F.startswith("rest", "label"), F.col("edits") == 1
    moves = (
        F.when(F.col("child").isNull(), F.array(move(0, 1)))
        .when(follows, F.array(F.when(edited, move(1, 1)).otherwise(move(1, 0))))
        .otherwise(F.array(move(0, 1), F.when(F.col("rest") != "", move(1, 1)), F.when(F.substring("rest", 2, 1) == F.col("label"), move(2, 1)))))
    arrives = F.when(edited, F.col("rest") == F.col("label")).otherwise(F.levenshtein("rest", "label", 1) == 1)
    found = None
    while True:
        reached = materialize(
            states.join(edges, "node").where(F.when(F.col("child").isNull(), arrives).otherwise(~edited | follows))
            .select("word", F.col("target").alias("near"), "after", F.explode(moves).alias("to")).where("to IS NOT NULL")
            .select("word", "near", "to.*", "after").where(F.expr("near IS NOT NULL OR edits = 0") | F.contains("after", _next("rest"))).drop("after"),
            "trie-states")
        pairs = reached.where("near IS NOT NULL").select("word", "near")
        found = found.union(pairs) if found else pairs
        states = reached.where("near IS NULL").drop("near")
        if states.isEmpty():
            return found.distinct()


def group_variants(words: DataFrame, ratio: int = 10, depth: int = 48) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table of words and their counts, ``word, n``.

    ``form`` is the most frequent word one edit away (ties: the smallest), if it is ``ratio`` times as frequent, with
    ``form_n`` its count; ``root`` is where the forms lead to in the end, the word itself if it has none.
    ``n_near`` counts the words one edit away. Counts of repeated words add up; null words are left out.
    """
    words = materialize(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = near_words(words.select("word"), depth).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    variants = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n")), "variants")
    leads = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; counts grow with every step, so there are few
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if leads.join(further, "root", "left_semi").isEmpty():
            break
        leads = materialize(leads.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return variants.join(leads, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
