"""Reports over TCP flow tables (one connection per row, see :mod:`tidepool.sources.flow_log`).

Every report is a projection, filter and (partial + final) hash aggregation, so the scan reads
only the columns named here and a busy client IP is combined map-side before any shuffle.
Counting conventions follow the flow-log tooling these reports come from:

* a connection count per group counts rows whose ``ip_c`` is not null, so the group of rows
  without a client IP reports 0;
* sums skip nulls and are null when no term is present;
* a row's total traffic is ``unique_bytes_c + unique_bytes_s`` and is missing when either is;
* percentages are doubles from 0 to 100, null when the denominator is 0 or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.scans import CHUNK, Scan, chunk_by_range, keyed_scan
from tidepool.session import materialize

UP = "unique_bytes_c"
DOWN = "unique_bytes_s"


def _pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; null on a zero or null denominator."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def _ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (a top-k, planned without a full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


# -- projections and filters -------------------------------------------------------------


def project_endpoints(flows: DataFrame) -> DataFrame:
    """Client and server address, port and payload bytes of each connection."""
    return flows.select("ip_c", "port_c", "data_bytes_c", "ip_s", "port_s", "data_bytes_s")


def exclude_client_port(flows: DataFrame, port: int = 5590) -> DataFrame:
    """Connections whose client port is known and differs from ``port``."""
    return flows.where(F.col("port_c").isNotNull() & (F.col("port_c") != F.lit(port)))


def filter_matches(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches the regular expression over the whole string
    (case-sensitive); null never matches."""
    return df.where(F.col(column).rlike(rf"\A(?:{pattern})\z"))


def flow_total_bytes(flows: DataFrame) -> DataFrame:
    """Upload, download and their sum per connection (null when either side is null)."""
    return flows.select("ip_c", UP, DOWN, (F.col(UP) + F.col(DOWN)).alias("total_bytes"))


# -- per-client reports ------------------------------------------------------------------


def connections_per_client(flows: DataFrame) -> DataFrame:
    """``ip_c, n``: connections per client IP; the null-IP group reports 0."""
    return flows.groupBy("ip_c").agg(F.count("ip_c").alias("n"))


def connections_excluding_port(flows: DataFrame, port: int = 5590) -> DataFrame:
    """Connections per client IP after leaving out one client port (and unknown ports)."""
    return connections_per_client(exclude_client_port(project_endpoints(flows), port))


def count_matching_connections(flows: DataFrame, column: str = "ssl_server_hello",
                               pattern: str = ".*akamai.*") -> DataFrame:
    """``n``: connections with a client IP whose ``column`` matches ``pattern`` (whole string).

    Always one row, 0 when nothing matches.
    """
    matched = filter_matches(flows.select("ip_c", column), column, pattern)
    return matched.agg(F.count("ip_c").alias("n"))


def bytes_per_client(flows: DataFrame) -> DataFrame:
    """``ip_c, up_bytes, down_bytes, total_bytes`` per client IP."""
    return flow_total_bytes(flows).groupBy("ip_c").agg(
        F.sum(UP).alias("up_bytes"),
        F.sum(DOWN).alias("down_bytes"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def _upload_order() -> list[Column]:
    return [F.col("up_bytes").desc_nulls_last(), F.col("ip_c").asc_nulls_last()]


def top_uploaders(flows: DataFrame, k: int = 100) -> DataFrame:
    """``rank, ip_c, up_bytes``: the ``k`` clients with the largest upload sums.

    Ties go to the smaller IP string; null sums and the null IP come last.
    """
    per_client = flows.groupBy("ip_c").agg(F.sum(UP).alias("up_bytes"))
    return _ranked(per_client, _upload_order(), k).select("rank", "ip_c", "up_bytes")


def top_uploader_largest_flow(flows: DataFrame, k: int = 100) -> DataFrame:
    """For each of the top ``k`` uploaders, its largest upload and that upload's share.

    ``ip_c, up_bytes, max_flow_bytes, pct_of_client, pct_of_all``: the sum and maximum come
    from one aggregation (no join back to the flows); the grand total of uploads is a plain sum
    over one column.
    """
    per_client = flows.groupBy("ip_c").agg(
        F.sum(UP).alias("up_bytes"), F.max(UP).alias("max_flow_bytes")
    )
    grand_total = flows.agg(F.sum(UP)).scalar()
    top = per_client.orderBy(*_upload_order()).limit(k)
    return top.select(
        "ip_c",
        "up_bytes",
        "max_flow_bytes",
        _pct(F.col("max_flow_bytes"), F.col("up_bytes")).alias("pct_of_client"),
        _pct(F.col("max_flow_bytes"), grand_total).alias("pct_of_all"),
    )


def client_traffic_report(flows: DataFrame) -> DataFrame:
    """One row per client IP: connections, traffic, largest upload and distinct servers."""
    per_client = flows.select(
        "ip_c", "ip_s", UP, DOWN, (F.col(UP) + F.col(DOWN)).alias("total_bytes")
    )
    agg = per_client.groupBy("ip_c").agg(
        F.count("ip_c").alias("n"),
        F.sum(UP).alias("up_bytes"),
        F.sum(DOWN).alias("down_bytes"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max(UP).alias("max_flow_bytes"),
        F.count_distinct("ip_s").alias("n_servers"),
    )
    return agg.select(
        "ip_c", "n", "up_bytes", "down_bytes", "total_bytes", "max_flow_bytes",
        _pct(F.col("max_flow_bytes"), F.col("up_bytes")).alias("pct_of_client"),
        "n_servers",
    )


def top_client_server_pairs(flows: DataFrame, k: int = 100) -> DataFrame:
    """``rank, ip_c, ip_s, n_flows, total_bytes``: the ``k`` client-server pairs with the most
    traffic (ties by client then server, nulls last)."""
    pairs = flows.select("ip_c", "ip_s", (F.col(UP) + F.col(DOWN)).alias("t")).groupBy(
        "ip_c", "ip_s"
    ).agg(F.count(F.lit(1)).alias("n_flows"), F.sum("t").alias("total_bytes"))
    order = [
        F.col("total_bytes").desc_nulls_last(),
        F.col("ip_c").asc_nulls_last(),
        F.col("ip_s").asc_nulls_last(),
    ]
    return _ranked(pairs, order, k).select("rank", "ip_c", "ip_s", "n_flows", "total_bytes")


def hour_of_start(flows: DataFrame) -> Column:
    """UTC hour in which the connection started (``first_time_abs`` is ms since the epoch);
    null when the start time is missing or not a finite number."""
    ms = F.col("first_time_abs")
    finite = ~F.isnan(ms) & (F.abs(ms) != F.lit(float("inf")))
    micros = F.when(finite, F.floor(ms * F.lit(1000.0)))
    hour_us = F.lit(3_600_000_000)
    # Truncate on the epoch scale, so the result does not depend on the session time zone.
    return F.timestamp_micros(micros - F.pmod(micros, hour_us))


def hourly_client_traffic(flows: DataFrame) -> DataFrame:
    """``ip_c, hour, n_flows, up_bytes, down_bytes`` per client and UTC hour of connection
    start; rows without a start time are left out. Late-logged rows count in their own hour."""
    timed = flows.select("ip_c", UP, DOWN, hour_of_start(flows).alias("hour")).where(
        F.col("hour").isNotNull()
    )
    return timed.groupBy("ip_c", "hour").agg(
        F.count(F.lit(1)).alias("n_flows"), F.sum(UP).alias("up_bytes"), F.sum(DOWN).alias("down_bytes")
    )


def client_sessions(flows: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """``ip_c, start_ms, last_start_ms, n_flows, up_bytes, down_bytes``: each client's sessions.

    A session ends when the client starts no connection for more than ``gap_ms``. Connections that
    start in the same half gap always share a session, so they are combined first, before the
    shuffle. What is ordered per client is one row per half gap in which it was active: the
    number of these is bounded by the time covered, however busy the client. Connections without
    a client or a start time are left out.
    """
    start = F.col("first_time_abs")
    spells = (
        flows.select("ip_c", "first_time_abs", UP, DOWN).where(F.col("ip_c").isNotNull() & start.isNotNull() & ~F.isnan(start))
        .groupBy("ip_c", F.rint(start / (gap_ms / 2)).alias("spell"))
        .agg(F.min(start).alias("first"), F.max(start).alias("last"), F.count(F.lit(1)).alias("n"),
             F.sum(UP).alias("up"), F.sum(DOWN).alias("down"))
    )
    in_order = Window.partitionBy("ip_c").orderBy("spell")
    idle = F.col("first") - F.lag("last").over(in_order)
    return (
        spells.withColumn("fresh", F.coalesce(idle > gap_ms, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("fresh").over(in_order))
        .groupBy("ip_c", "session")
        .agg(F.min("first").alias("start_ms"), F.max("last").alias("last_start_ms"), F.sum("n").alias("n_flows"),
             F.sum("up").alias("up_bytes"), F.sum("down").alias("down_bytes"))
        .drop("session")
    )


def peak_concurrent_connections(flows: DataFrame) -> DataFrame:
    """``ip_c, peak, peak_at_ms``: the most connections a client had open at one moment, and the first such moment.

    A connection is open from its start to its end, both included. Starts and ends are put in one
    order and dealt to tasks in stretches of it, so that a busy client is spread over many tasks.
    Each stretch reports its balance and its highest point, and these few rows give the peak.
    Connections without a client, start or duration, or with a negative duration, are left out.
    """
    start, duration = F.col("first_time_abs"), F.col("completion_time")
    known = flows.select("ip_c", "first_time_abs", "completion_time").where(
        F.col("ip_c").isNotNull() & start.isNotNull() & ~F.isnan(start) & (duration >= 0) & ~F.isnan(duration))
    moments = known.select("ip_c", F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct((start + duration).alias("at"), F.lit(-1).alias("change")))))
    starts_first = F.col("change").desc()
    in_stretch = Window.partitionBy("ip_c", CHUNK).orderBy("at", starts_first).rowsBetween(Window.unboundedPreceding, 0)
    stretches = (
        chunk_by_range(moments, ["ip_c"], ["at", starts_first])
        .withColumn("open", F.sum("change").over(in_stretch))
        .groupBy("ip_c", CHUNK)
        .agg(F.sum("change").alias("balance"), F.max("open").alias("highest"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("at"))
    )
    earlier = Window.partitionBy("ip_c").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return (
        stretches.withColumn("peak", F.col("highest") + F.coalesce(F.sum("balance").over(earlier), F.lit(0)))
        .groupBy("ip_c").agg(F.max("peak").alias("peak"), F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_at_ms"))
    )


def _known_start() -> Column:
    """Whether the connection start is a finite number."""
    start = F.col("first_time_abs")
    return start.isNotNull() & ~F.isnan(start) & (F.abs(start) != F.lit(float("inf")))


def regular_connections(flows: DataFrame, min_starts: int = 3) -> DataFrame:
    """``ip_c, ip_s, port_s, n_starts, median_gap_ms, jitter_ms``: how evenly clients return to a server port.

    ``median_gap_ms`` is the median time between neighbouring starts and ``jitter_ms`` the median
    distance of the gaps from it, both exact; a connection that is logged twice counts once. The
    starts are put in order in stretches, so a busy client is spread over many tasks. The medians
    work on counts per gap length: gaps add up to the time covered, so even a busy group has few
    different ones.
    """
    keys = ["ip_c", "ip_s", "port_s"]
    starts = (
        flows.select(*keys, "first_time_abs").where(_known_start()).dropna(subset=keys)
        .withColumnRenamed("first_time_abs", "at").distinct()
    )
    at = F.col("at")
    in_order = keyed_scan(chunk_by_range(starts, keys, ["at"]), keys, [at], [Scan("previous", "max", at, inclusive=False)])
    gaps = materialize(
        in_order.where("previous IS NOT NULL").groupBy(*keys, (at - F.col("previous")).alias("gap"))
        .agg(F.count(F.lit(1)).alias("n")), "gaps")
    typical = gaps.groupBy(*keys).agg(
        (F.sum("n") + 1).alias("n_starts"), F.percentile("gap", F.lit(0.5), F.col("n")).alias("median_gap_ms")
    ).where(F.col("n_starts") >= min_starts)
    distance = F.abs(F.col("gap") - F.col("median_gap_ms"))
    return gaps.join(typical, keys).groupBy(*keys, "n_starts", "median_gap_ms").agg(
        F.percentile(distance, F.lit(0.5), F.col("n")).alias("jitter_ms"))


def server_sweeps(flows: DataFrame, window_ms: int = 3_600_000) -> DataFrame:
    """``ip_c, max_servers, start_ms``: the most servers a client contacted within ``window_ms``, and
    the first connection from which on it did.

    A window that begins at ``t`` holds a server if one of its connections starts from ``t`` to
    ``t + window_ms``. The beginnings for which this is so form spans, each ending with a connection,
    and the count at ``t`` is the number of spans open then. Connections to one server within half
    a window are combined before the shuffle, and the ends of all spans are dealt to tasks in
    stretches of their order, so a busy client is spread over many tasks.
    """
    known = flows.select("ip_c", "ip_s", F.col("first_time_abs").alias("at")).where(
        F.col("ip_c").isNotNull() & F.col("ip_s").isNotNull() & _known_start())
    by_spell = Window.partitionBy("ip_c", "ip_s").orderBy("spell")
    visits = (
        known.groupBy("ip_c", "ip_s", F.rint(F.col("at") / (window_ms / 2)).alias("spell"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("opens", F.coalesce(F.lag("last").over(by_spell) < F.col("first") - window_ms, F.lit(True)))
        .withColumn("closes", F.coalesce(F.lead("first").over(by_spell) - window_ms > F.col("last"), F.lit(True)))
    )
    # At one moment spans open first (1), then connections look at the count (0), then spans close (-1).
    moments = (
        visits.where("opens").select("ip_c", (F.col("first") - window_ms).alias("at"), F.lit(1).alias("change"))
        .union(visits.where("closes").select("ip_c", "last", F.lit(-1)))
        .union(known.select("ip_c", "at", F.lit(0)).distinct())
    )
    opening_first = F.col("change").desc()
    so_far = Window.partitionBy("ip_c", CHUNK).orderBy("at", opening_first).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("ip_c").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    best = F.min(F.when(F.col("change") == 0, F.struct((-F.col("open")).alias("less"), "at")))
    return (
        chunk_by_range(moments, ["ip_c"], ["at", opening_first])
        .withColumn("open", F.sum("change").over(so_far))
        .groupBy("ip_c", CHUNK).agg(F.sum("change").alias("balance"), best.alias("best"))
        .withColumn("n", F.coalesce(F.sum("balance").over(earlier), F.lit(0)) - F.col("best.less"))
        .where("best IS NOT NULL")
        .groupBy("ip_c")
        .agg(F.max("n").alias("max_servers"), F.min_by("best.at", F.struct(-F.col("n"), "best.at")).alias("start_ms"))
    )


# -- global figures ----------------------------------------------------------------------


def min_client_mss(flows: DataFrame) -> DataFrame:
    """``min_mss``: smallest client MSS (zeros count; null when none is known)."""
    return flows.agg(F.min("mss_c").alias("min_mss"))


def share_matching(flows: DataFrame, predicate: Column) -> DataFrame:
    """``n_match, n_total, pct``: rows satisfying ``predicate`` out of all rows, in one pass."""
    n_match = F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint")
    n_total = F.count(F.lit(1))
    return flows.agg(n_match.alias("n_match"), n_total.alias("n_total")).select(
        "n_match", "n_total", _pct(F.col("n_match"), F.col("n_total")).alias("pct")
    )


def pct_min_window(flows: DataFrame, window: int = 1460) -> DataFrame:
    """Share of connections whose minimum client window equals ``window``."""
    return share_matching(flows.select("win_min_c"), F.col("win_min_c") == F.lit(window))


def pct_flows_to_port(flows: DataFrame, port: int = 80) -> DataFrame:
    """Share of connections to server port ``port``."""
    return share_matching(flows.select("port_s"), F.col("port_s") == F.lit(port))


def server_port_byte_share(flows: DataFrame, bytes_col: str = UP) -> DataFrame:
    """``port_s, bytes, pct``: bytes received per server port and its share of all of them.

    The port domain is at most 65,536 values plus null, so the grand total is a window over
    the aggregated rows, which never holds more than that.
    """
    per_port = flows.groupBy("port_s").agg(F.sum(bytes_col).alias("bytes"))
    total = F.sum("bytes").over(Window.partitionBy())
    return per_port.select("port_s", "bytes", _pct(F.col("bytes"), total).alias("pct"))


def port_traffic_summary(flows: DataFrame) -> DataFrame:
    """Per server port: connections and their share, uploaded bytes and their share, and
    distinct client IPs."""
    per_port = flows.groupBy("port_s").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.sum(UP).alias("bytes"),
        F.count_distinct("ip_c").alias("n_clients"),
    )
    everything = Window.partitionBy()
    return per_port.select(
        "port_s",
        "n_flows",
        _pct(F.col("n_flows"), F.sum("n_flows").over(everything)).alias("pct_flows"),
        "bytes",
        _pct(F.col("bytes"), F.sum("bytes").over(everything)).alias("pct_bytes"),
        "n_clients",
    )


def client_min_window_distribution(flows: DataFrame) -> DataFrame:
    """``win_min_c, n, pct``: connections per minimum client window value (null is a value).

    The denominator is the table's row count, a scalar subquery answered from file metadata.
    """
    total = flows.agg(F.count(F.lit(1))).scalar()
    return flows.groupBy("win_min_c").agg(F.count(F.lit(1)).alias("n")).select(
        "win_min_c", "n", _pct(F.col("n"), total).alias("pct")
    )


def tls_server_name_counts(flows: DataFrame) -> DataFrame:
    """``ssl_server_hello, n_flows, n_clients`` per server name (exact text; null and ``-``
    are not names)."""
    named = flows.select("ssl_server_hello", "ip_c").where(
        F.col("ssl_server_hello").isNotNull() & (F.col("ssl_server_hello") != F.lit("-"))
    )
    return named.groupBy("ssl_server_hello").agg(
        F.count(F.lit(1)).alias("n_flows"), F.count_distinct("ip_c").alias("n_clients")
    )


def flow_overview(flows: DataFrame, akamai_pattern: str = ".*akamai.*", window: int = 1460,
                  port: int = 80) -> DataFrame:
    """One row summarising the log: flows, distinct clients, the scalar exercises and the
    upload and download totals, computed in a single aggregation."""
    akamai = F.col("ssl_server_hello").rlike(rf"\A(?:{akamai_pattern})\z") & F.col("ip_c").isNotNull()
    row = flows.agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.count_distinct("ip_c").alias("n_clients"),
        F.count_if(F.coalesce(akamai, F.lit(False))).cast("bigint").alias("n_akamai"),
        F.min("mss_c").alias("min_mss"),
        F.count_if(F.coalesce(F.col("win_min_c") == F.lit(window), F.lit(False))).alias("_win"),
        F.count_if(F.coalesce(F.col("port_s") == F.lit(port), F.lit(False))).alias("_port"),
        F.sum(UP).alias("up_bytes"),
        F.sum(DOWN).alias("down_bytes"),
    )
    return row.select(
        "n_flows", "n_clients", "n_akamai", "min_mss",
        _pct(F.col("_win"), F.col("n_flows")).alias("pct_win_1460"),
        _pct(F.col("_port"), F.col("n_flows")).alias("pct_port_80"),
        "up_bytes", "down_bytes",
    )


def upload_quantiles_per_port(flows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``port_s, n, p50, p90, p99`` of uploaded bytes per connection for each server port.

    Quantiles come from Spark's mergeable quantile summaries (bounded memory per group, rank
    error at most ``n / accuracy``); ``n`` is exact.
    """
    q = F.percentile_approx(UP, [0.5, 0.9, 0.99], accuracy)
    agg = flows.select("port_s", UP).where(F.col(UP).isNotNull()).groupBy("port_s").agg(
        F.count(UP).alias("n"), q.alias("q")
    )
    return agg.select("port_s", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
