"""Keyed state compacted from a key-value command log.

The log has one command per row: ``cmd_id, seq, issued_at, key, op, field, value, score``.
Commands apply in ascending ``seq``; rows sharing a ``cmd_id`` are copies of one command and
apply once; ``op`` is case-insensitive; keys, fields, members and values are exact strings.
No server is involved: each kind of state is a table computed from the whole log.

Every table first picks its own commands and columns, and drops copies only then, so no command
is shuffled for a table that does not use it. Orderings per key (counters, lists, sorted-set
positions) are running aggregates computed with :mod:`tidepool.operators.scans`, which spreads one
busy key over many tasks. Last-write-wins state (strings, hash fields, sorted-set scores) is a
``max_by`` aggregate, combined map-side; copies don't change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.integers import strict_long
from tidepool.functions.render import render_map
from tidepool.operators.scans import Scan, chunk_by_range, keyed_row_number, keyed_scan
from tidepool.session import materialize

# Commands the log format knows; anything else is quarantined as unknown.
KNOWN_OPS = ["SET", "GET", "INCR", "INCRBY", "LPUSH", "LPOP", "LRANGE", "ZADD", "ZRANGE",
             "HSET", "HGET", "HGETALL", "PING"]
READ_OPS = ["GET", "HGET", "HGETALL", "LRANGE", "ZRANGE"]
#: Commands per stretch of the log that are summed up together when a counter is computed.
STRETCH = 1 << 20


def _cmd() -> Column:
    return F.upper("op")


def latest_values(log: DataFrame) -> DataFrame:
    """``key, value``: the value of each key's last SET (increments are not applied)."""
    return log.where(_cmd() == "SET").groupBy("key").agg(F.max_by("value", "seq").alias("value"))


def _counter_commands(log: DataFrame) -> DataFrame:
    """``cmd_id, key, seq, sets, set_value, delta`` of every SET, INCR and INCRBY."""
    amount = F.when(_cmd() == "INCR", F.lit(1)).when(_cmd() == "INCRBY", strict_long("value"))
    return log.where(_cmd().isin("SET", "INCR", "INCRBY")).select(
        "cmd_id", "key", "seq", (_cmd() == "SET").alias("sets"), F.when(_cmd() == "SET", strict_long("value")).alias("set_value"),
        F.coalesce(amount, F.lit(0)).cast("decimal(38,0)").alias("delta"),
    ).dropDuplicates(["cmd_id"])


def _counter_steps(log: DataFrame) -> DataFrame:
    """``key, seq, sets, counter`` after every SET, INCR and INCRBY."""
    order = [F.col("seq")]
    last_set = F.when(F.col("sets"), F.struct("seq", F.col("set_value").alias("v"), F.col("_total").alias("t")))
    steps = keyed_scan(chunk_by_range(_counter_commands(log), ["key"], order), ["key"], order, [
        Scan("_total", "sum", F.col("delta")),
        Scan("_last_set", "max", last_set),
    ])
    counter = F.when(F.col("_last_set").isNull(), F.col("_total")).otherwise(
        F.col("_last_set.v") + (F.col("_total") - F.col("_last_set.t")))
    return steps.select("key", "seq", "sets", counter.try_cast("bigint").alias("counter"))


def running_counters(log: DataFrame) -> DataFrame:
    """``key, seq, counter``: each counter's value after every SET, INCR and INCRBY.

    A counter starts at 0; SET of a base-10 64-bit integer sets it, any other SET makes it null
    until the next SET; INCR adds 1; INCRBY adds an integer argument and ignores anything else.
    While a counter lies outside 64 bits it reads as null.

    Computed as ``value of the latest SET + (running delta now - running delta at that SET)``:
    two running aggregates (a sum, then a max over SET positions), both balanced over hot keys.
    """
    return _counter_steps(log).select("key", "seq", "counter")


def stretch_width(log: DataFrame, commands: int = STRETCH) -> int:
    """How many values of ``seq`` hold about ``commands`` commands, however far apart these are numbered.

    Measured between the 5th and the 95th percentile, so single numbers far off don't count.
    """
    (low, high), n = log.agg(F.percentile_approx("seq", [0.05, 0.95]).alias("q"), F.count("seq").alias("n")).select(
        F.coalesce("q", F.array(F.lit(0), F.lit(0))), "n").first()
    return max(1, (high - low + 1) * commands // max(1, n * 9 // 10))


def counter_parts(log: DataFrame, block: int | None = None) -> DataFrame:
    """Each counter's commands summed up per stretch of ``block`` places in the log, by default :func:`stretch_width`.

    ``key, block, last_set, added, last_seq``: the last SET of the stretch with its ``seq`` and
    value, the sum of the increments after it, and the last command. A busy key is spread over its
    stretches; :func:`counters_from_parts` puts them together.
    """
    block = block or stretch_width(log)
    together = Window.partitionBy("key", "block")
    commands = _counter_commands(log).withColumn("block", F.floor(F.col("seq") / block)).withColumn(
        "last_set", F.max(F.when(F.col("sets"), F.struct("seq", F.col("set_value").alias("v")))).over(together))
    later = F.col("last_set").isNull() | (F.col("seq") > F.col("last_set.seq"))
    return commands.groupBy("key", "block").agg(
        F.max("last_set").alias("last_set"), F.sum(F.when(later, F.col("delta")).otherwise(0)).cast("decimal(38,0)").alias("added"),
        F.max("seq").alias("last_seq"))


def counters_from_parts(parts: DataFrame) -> DataFrame:
    """``key, counter, last_seq`` from the stretches of every counter."""
    parts = parts.withColumn("_set", F.max("last_set").over(Window.partitionBy("key")))
    counts = F.col("_set").isNull() | (F.col("last_seq") >= F.col("_set.seq"))  # not before the last SET
    sums = parts.groupBy("key").agg(
        F.max("_set").alias("_set"), F.sum(F.when(counts, F.col("added"))).alias("added"), F.max("last_seq").alias("last_seq"))
    start = F.when(F.col("_set").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("_set.v"))
    return sums.select("key", (start + F.col("added")).try_cast("bigint").alias("counter"), "last_seq")


def counter_values(log: DataFrame, commands: int = STRETCH) -> DataFrame:
    """``key, counter, last_seq``: each counter after its last SET, INCR or INCRBY.

    Worked out in stretches of about ``commands`` commands, so that a busy counter is spread over many tasks.
    """
    return counters_from_parts(counter_parts(log, stretch_width(log, commands)))


def _range_filter(df: DataFrame, idx: Column, length: Column, start: int, stop: int) -> DataFrame:
    """Rows whose 0-based ``idx`` lies in ``[start, stop]`` (inclusive, negatives from the end)."""
    first, last = _range_bounds(F.lit(start), F.lit(stop), length)
    return df.where(idx.between(first, last))


def _range_bounds(start: Column, stop: Column, length: Column) -> tuple[Column, Column]:
    """First and last index of a range in which negative numbers count from the end."""
    first = F.greatest(F.when(start < 0, length + start).otherwise(start), F.lit(0))
    return first, F.least(F.when(stop < 0, length + stop).otherwise(stop), length - 1)


def _list_commands(log: DataFrame) -> DataFrame:
    """``cmd_id, key, seq, value, step``: pushes (1) and pops (-1)."""
    return log.where(((_cmd() == "LPUSH") & F.col("value").isNotNull()) | (_cmd() == "LPOP")).select(
        "cmd_id", "key", "seq", F.when(_cmd() == "LPUSH", F.col("value")).alias("value"),
        F.when(_cmd() == "LPUSH", 1).otherwise(-1).cast("bigint").alias("step")).dropDuplicates(["cmd_id"])


def list_state(log: DataFrame, start: int = 0, stop: int = -1) -> DataFrame:
    """``key, idx, value``: surviving list items, newest first, in the index range.

    With ``h`` the running count of pushes minus pops, a push survives exactly when no later
    ``h`` is lower than its own (pops on an empty list do nothing). Both running aggregates and
    the final numbering of survivors are balanced over hot keys.
    """
    order = [F.col("seq")]
    survives = (F.col("step") == 1) & (F.col("_later_min").isNull() | (F.col("_later_min") >= F.col("_h")))
    scanned = keyed_scan(chunk_by_range(_list_commands(log), ["key"], order), ["key"], order, [
        Scan("_h", "sum", F.col("step")),
        Scan("_later_min", "min", F.col("_h"), backward=True, inclusive=False),
        # Position from the newest end: survivors at or after this row, over the same chunks.
        Scan("_pos", "sum", F.when(survives, F.lit(1)).otherwise(F.lit(0)).cast("bigint"), backward=True),
    ])
    survivors = scanned.where(survives).select("key", "value", (F.col("_pos") - 1).alias("idx"))
    if (start, stop) == (0, -1):
        return survivors.select("key", "idx", "value")
    lengths = survivors.groupBy("key").agg(F.count(F.lit(1)).alias("_len"))
    indexed = survivors.join(lengths, "key")
    return _range_filter(indexed, F.col("idx"), F.col("_len"), start, stop).select("key", "idx", "value")


def sorted_set_range(log: DataFrame, start: int = 0, stop: int = -1) -> DataFrame:
    """``key, idx, member, score``: sorted-set members by ascending score (ties by member in
    code-point order), in the index range. Re-adding a member replaces its score; a ZADD
    without member or score is ignored."""
    adds = log.where((_cmd() == "ZADD") & F.col("field").isNotNull() & F.col("score").isNotNull())
    members = adds.groupBy("key", F.col("field").alias("member")).agg(F.max_by("score", "seq").alias("score"))
    numbered = keyed_row_number(members, ["key"], [F.col("score"), F.col("member")], out="_pos")
    lengths = members.groupBy("key").agg(F.count(F.lit(1)).alias("_len"))
    indexed = numbered.join(lengths, "key").withColumn("idx", F.col("_pos") - 1)
    return _range_filter(indexed, F.col("idx"), F.col("_len"), start, stop).select(
        "key", "idx", "member", "score"
    )


def hash_state(log: DataFrame) -> DataFrame:
    """``key, fields``: the latest value of every field of every hash, as one map per key."""
    sets = log.where((_cmd() == "HSET") & F.col("field").isNotNull())
    latest = sets.groupBy("key", "field").agg(F.max_by("value", "seq").alias("value"))
    return latest.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))


def hash_history(log: DataFrame) -> DataFrame:
    """``key, field, value, from_seq, from_at, to_seq, to_at``: every period in which a hash field held one value.

    A period ends where the next begins, the latest has no end; setting the same value again begins none. Each HSET
    looks back at the one before it and ahead to the next change, by scans that spread a busy field over many tasks.
    """
    sets = log.where((_cmd() == "HSET") & F.col("field").isNotNull()).select(
        "cmd_id", "key", "field", "seq", "issued_at", "value").dropDuplicates(["cmd_id"])
    field, order = ["key", "field"], [F.col("seq")]
    begins = F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value"))
    return keyed_scan(chunk_by_range(sets, field, order), field, order, [
        Scan("_before", "max", F.struct("seq", "value"), inclusive=False),
        Scan("_after", "min", F.when(begins, F.struct("seq", "issued_at")), backward=True, inclusive=False),
    ]).where(begins).select(
        *field, "value", F.col("seq").alias("from_seq"), F.col("issued_at").alias("from_at"),
        F.col("_after.seq").alias("to_seq"), F.col("_after.issued_at").alias("to_at"))


def quarantine(log: DataFrame) -> DataFrame:
    """``cmd_id, seq, key, op, reason`` for each command that cannot be applied.

    The first applicable reason wins: ``unknown_op``; ``missing_argument`` (SET, LPUSH, INCRBY
    or HSET without value, ZADD without member or score, HSET without field); ``not_integer``
    (an INCRBY argument that is not a base-10 64-bit integer).
    """
    value = F.col("value")
    missing = (
        (_cmd().isin("SET", "LPUSH", "INCRBY", "HSET") & value.isNull())
        | ((_cmd() == "ZADD") & (F.col("field").isNull() | F.col("score").isNull()))
        | ((_cmd() == "HSET") & F.col("field").isNull())
    )
    reason = (
        F.when(~_cmd().isin(*KNOWN_OPS), F.lit("unknown_op"))
        .when(missing, F.lit("missing_argument"))
        .when((_cmd() == "INCRBY") & strict_long(value).isNull(), F.lit("not_integer"))
    )
    flagged = log.select("cmd_id", "seq", "key", "op", reason.alias("reason")).where(F.col("reason").isNotNull())
    return flagged.dropDuplicates(["cmd_id"])


def keyspace_summary(log: DataFrame) -> DataFrame:
    """``key, n_commands, first_at, last_at, last_seq``: activity per key (copies counted once)."""
    cmds = log.select("cmd_id", "seq", "issued_at", "key").dropDuplicates(["cmd_id"])
    return cmds.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_commands"),
        F.min("issued_at").alias("first_at"),
        F.max("issued_at").alias("last_at"),
        F.max("seq").alias("last_seq"),
    )


def _writes(log: DataFrame) -> DataFrame:
    """``key, kind, field, seq, value, score``: what each write leaves in a string, hash field or set member."""
    none, no_score = F.lit("").alias("field"), F.lit(None).cast("double").alias("score")
    has_field = F.col("field").isNotNull()
    strings = log.where(_cmd() == "SET").select("key", F.lit("string").alias("kind"), none, "seq", "value", no_score)
    counters = _counter_steps(log).where(~F.col("sets") & F.col("counter").isNotNull()).select(
        "key", F.lit("string"), none, "seq", F.col("counter").cast("string"), no_score)
    hashes = log.where((_cmd() == "HSET") & has_field).select("key", F.lit("hash"), "field", "seq", "value", no_score)
    members = log.where((_cmd() == "ZADD") & has_field & F.col("score").isNotNull()).select(
        "key", F.lit("sorted set"), "field", "seq", F.lit(None).cast("string"), "score")
    return strings.union(counters).union(hashes).union(members)


def get_replies(log: DataFrame, reads: DataFrame | None = None) -> DataFrame:
    """What every GET, HGET, HGETALL, LRANGE and ZRANGE returned at its place in ``seq`` order.

    Reads come from the log, where ranges cover the whole list or set, and from ``reads`` (``cmd_id,
    seq, key, op, field, start, stop``). One row per read: ``cmd_id, seq, key, op, reply``, and the
    parts of a reply with several values: ``fields`` (HGETALL, a map) or ``items`` (LRANGE newest
    first, ZRANGE by score and member). ``reply`` writes those as ``{k=v, ...}`` and ``[a, b]``.

    GET reads the last SET value or a counter's current value; an increment that fails changes
    nothing. A read of something never written replies null or an empty map or list, as does a read
    of the wrong kind; a range without start or stop replies null.

    Each value is carried forward in its own slot by one running last-write-wins scan, balanced over
    hot keys. A list item's slot is its height above the list's end, so a range looks at just the
    items it returns; HGETALL and ZRANGE look at what their hash or set held by then.
    """
    whole = log.select("*", F.lit(0).cast("bigint").alias("start"), F.lit(-1).cast("bigint").alias("stop"))
    columns = ["cmd_id", "seq", "key", "op", "field", "start", "stop"]
    asked = whole.where(_cmd().isin(*READ_OPS)).select(*columns)
    if reads is not None:
        asked = asked.union(reads.where(_cmd().isin(*READ_OPS)).select(*columns))
    asked = materialize(asked.dropDuplicates(["cmd_id"]), "reads")

    order = [F.col("seq")]
    nothing = F.lit(None).cast("string").alias("value")
    moves = _list_commands(log).select("key", "seq", "value", "step", *[
        F.lit(None).cast("bigint").alias(c) for c in ("cmd_id", "start", "stop")]).union(
        asked.where(_cmd() == "LRANGE").select("key", "seq", nothing, F.lit(0).cast("bigint"), "cmd_id", "start", "stop"))
    height = F.col("_sum") - F.least("_low", F.lit(0))  # pops of an empty list do nothing
    lists = materialize(keyed_scan(chunk_by_range(moves, ["key"], order), ["key"], order, [
        Scan("_sum", "sum", F.col("step")), Scan("_low", "min", F.col("_sum")),
    ]).withColumn("height", height), "list-heights")
    pushes = lists.where("step = 1").select(
        "key", F.lit("list").alias("kind"), F.col("height").cast("string").alias("field"), "seq", "value",
        F.lit(None).cast("double").alias("score"))
    first, last = _range_bounds(F.col("start"), F.col("stop"), F.col("height"))
    listed = lists.where("cmd_id IS NOT NULL").where(first <= last).select(
        "cmd_id", "key", "seq", "height", F.explode(F.sequence(first, last)).alias("place")).select(
        "cmd_id", "key", F.lit("list").alias("kind"), (F.col("height") - F.col("place")).cast("string").alias("field"), "seq", "place")

    writes = _writes(log).union(pushes)
    no_place = F.lit(None).cast("bigint").alias("place")
    single = asked.where((_cmd() == "GET") | ((_cmd() == "HGET") & F.col("field").isNotNull())).select(
        "cmd_id", "key", F.when(_cmd() == "GET", "string").otherwise("hash").alias("kind"),
        F.when(_cmd() == "GET", "").otherwise(F.col("field")).alias("field"), "seq", no_place)
    begun = _writes(log.where(_cmd().isin("HSET", "ZADD"))).groupBy("key", "kind", "field").agg(F.min("seq").alias("begun"))
    full = asked.where(_cmd().isin("HGETALL", "ZRANGE")).select(
        "cmd_id", "key", F.when(_cmd() == "HGETALL", "hash").otherwise("sorted set").alias("kind"), "seq").join(
        begun, ["key", "kind"]).where("begun < seq").select("cmd_id", "key", "kind", "field", "seq", no_place)

    slot = ["key", "kind", "field"]
    events = writes.select(F.lit(None).cast("bigint").alias("cmd_id"), *slot, "seq", no_place, "value", "score").union(
        single.union(full).union(listed).select("cmd_id", *slot, "seq", "place", nothing, F.lit(None).cast("double")))
    written = F.when(F.col("cmd_id").isNull(), F.struct("seq", "value", "score"))
    seen = keyed_scan(chunk_by_range(events, slot, order), slot, order, [Scan("_held", "max", written, inclusive=False)])
    held = seen.where("cmd_id IS NOT NULL AND _held IS NOT NULL").groupBy("cmd_id").agg(F.sort_array(F.collect_list(
        F.struct("_held.score", "place", "field", "_held.value"))).alias("held"))

    held_of = F.coalesce("held", F.array().cast(held.schema["held"].dataType))
    first, last = _range_bounds(F.col("start"), F.col("stop"), F.size("held"))
    members = F.when(first <= last, F.transform(F.slice("held", (first + 1).cast("int"), (last - first + 1).cast("int")), lambda x: x["field"]))
    items = F.when(F.col("start").isNotNull() & F.col("stop").isNotNull(), F.when(
        _cmd() == "LRANGE", F.transform("held", lambda x: x["value"])).when(
        _cmd() == "ZRANGE", F.coalesce(members, F.array().cast("array<string>"))))
    fields = F.when(_cmd() == "HGETALL", F.map_from_entries(F.transform("held", lambda x: F.struct(x["field"], x["value"]))))
    return (
        asked.join(held, "cmd_id", "left").withColumn("held", held_of).withColumns({"items": items, "fields": fields})
        .select("cmd_id", "seq", "key", "op", F.when(_cmd() == "HGETALL", render_map("fields")).when(
            _cmd().isin("LRANGE", "ZRANGE"), F.concat(F.lit("["), F.array_join("items", ", "), F.lit("]"))).otherwise(
            F.get("held", F.lit(0))["value"]).alias("reply"), "fields", "items")
    )
