"""Flow reports against their DuckDB SQL, on the small and the dirty tables."""

from __future__ import annotations

import pytest

from tidepool.plans import flow_reports as fr
from tests.oracle import assert_same

CASES = [
    ("connections_per_client", fr.connections_per_client, fr.CONNECTIONS_PER_CLIENT_SQL,
     "ip_c string, n bigint"),
    ("connections_excluding_port", fr.connections_excluding_port, fr.CONNECTIONS_EXCLUDING_PORT_SQL,
     "ip_c string, n bigint"),
    ("count_akamai_connections", fr.count_akamai_connections, fr.COUNT_AKAMAI_CONNECTIONS_SQL, "n bigint"),
    ("bytes_per_client", fr.bytes_per_client, fr.BYTES_PER_CLIENT_SQL,
     "ip_c string, up_bytes bigint, down_bytes bigint, total_bytes bigint"),
    ("top_uploaders", fr.top_uploaders, fr.TOP_UPLOADERS_SQL, "rank int, ip_c string, up_bytes bigint"),
    ("top_uploader_largest_flow", fr.top_uploader_largest_flow, fr.TOP_UPLOADER_LARGEST_FLOW_SQL,
     "ip_c string, up_bytes bigint, max_flow_bytes bigint, pct_of_client double, pct_of_all double"),
    ("min_client_mss", fr.min_client_mss, fr.MIN_CLIENT_MSS_SQL, "min_mss int"),
    ("pct_min_window_1460", fr.pct_min_window_1460, fr.PCT_MIN_WINDOW_1460_SQL,
     "n_match bigint, n_total bigint, pct double"),
    ("pct_flows_to_port_80", fr.pct_flows_to_port_80, fr.PCT_FLOWS_TO_PORT_80_SQL,
     "n_match bigint, n_total bigint, pct double"),
    ("server_port_byte_share", fr.server_port_byte_share, fr.SERVER_PORT_BYTE_SHARE_SQL,
     "port_s int, bytes bigint, pct double"),
    ("client_traffic_report", fr.client_traffic_report, fr.CLIENT_TRAFFIC_REPORT_SQL,
     "ip_c string, n bigint, up_bytes bigint, down_bytes bigint, total_bytes bigint, "
     "max_flow_bytes bigint, pct_of_client double, n_servers bigint"),
    ("port_traffic_summary", fr.port_traffic_summary, fr.PORT_TRAFFIC_SUMMARY_SQL,
     "port_s int, n_flows bigint, pct_flows double, bytes bigint, pct_bytes double, n_clients bigint"),
    ("flow_overview", fr.flow_overview, fr.FLOW_OVERVIEW_SQL,
     "n_flows bigint, n_clients bigint, n_akamai bigint, min_mss int, pct_win_1460 double, "
     "pct_port_80 double, up_bytes bigint, down_bytes bigint"),
    ("top_client_server_pairs", fr.top_client_server_pairs, fr.TOP_CLIENT_SERVER_PAIRS_SQL,
     "rank int, ip_c string, ip_s string, n_flows bigint, total_bytes bigint"),
    ("tls_server_name_counts", fr.tls_server_name_counts, fr.TLS_SERVER_NAME_COUNTS_SQL,
     "ssl_server_hello string, n_flows bigint, n_clients bigint"),
    ("hourly_client_traffic", fr.hourly_client_traffic, fr.HOURLY_CLIENT_TRAFFIC_SQL,
     "ip_c string, hour timestamp, n_flows bigint, up_bytes bigint, down_bytes bigint"),
    ("client_sessions", fr.client_sessions, fr.CLIENT_SESSIONS_SQL,
     "ip_c string, start_ms double, last_start_ms double, n_flows bigint, up_bytes bigint, down_bytes bigint"),
    ("peak_concurrent_connections", fr.peak_concurrent_connections, fr.PEAK_CONCURRENT_CONNECTIONS_SQL,
     "ip_c string, peak bigint, peak_at_ms double"),
    ("regular_connections", fr.regular_connections, fr.REGULAR_CONNECTIONS_SQL,
     "ip_c string, ip_s string, port_s int, n_starts bigint, median_gap_ms double, jitter_ms double"),
    ("server_sweeps", fr.server_sweeps, fr.SERVER_SWEEPS_SQL, "ip_c string, max_servers bigint, start_ms double"),
    ("client_min_window_distribution", fr.client_min_window_distribution,
     fr.CLIENT_MIN_WINDOW_DISTRIBUTION_SQL, "win_min_c int, n bigint, pct double"),
]


@pytest.mark.parametrize("name,job,sql,schema", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, job, sql, schema):
    tables_dir = request.getfixturevalue(which)
    df = job(spark, tables_dir)
    assert df.schema.simpleString() == f"struct<{schema.replace(', ', ',').replace(' ', ':')}>"
    assert_same(df, tables_dir, sql)


def _fixture(spark):
    from tidepool.sources.flow_log import FLOW_SCHEMA
    cols = ["ip_c", "port_c", "port_s", "unique_bytes_c", "unique_bytes_s", "mss_c", "win_min_c", "ssl_server_hello"]
    # Made-up connections covering null IPs and ports, ties and mixed-case server names.
    rows = [("A", 5590, 80, 30, 5, 1460, 1460, "x.akamai.example"),
            ("A", 1000, 443, 10, None, 1380, 8192, "AKAMAI.example"),
            ("B", 1001, 80, 40, 1, 0, 8192, "-"),
            ("C", None, 80, 0, 0, None, None, None),
            (None, 1002, 22, 20, 2, 1460, 1460, "akamai")]
    small = spark.createDataFrame(rows, ", ".join(
        f"{c} {FLOW_SCHEMA[c].dataType.simpleString()}" for c in cols))
    from pyspark.sql import functions as F
    return small.select(*[F.col(c) if c in cols else F.lit(None).cast(FLOW_SCHEMA[c].dataType).alias(c)
                          for c in FLOW_SCHEMA.fieldNames()])


def test_hand_worked_flows(spark):
    from tidepool.operators import flows as ops
    flows = _fixture(spark)
    assert sorted(map(tuple, ops.connections_per_client(flows).collect()), key=str) == sorted(
        [("A", 2), ("B", 1), ("C", 1), (None, 0)], key=str)
    assert sorted(map(tuple, ops.connections_excluding_port(flows).collect()), key=str) == sorted(
        [("A", 1), ("B", 1), (None, 0)], key=str)
    assert ops.count_matching_connections(flows).first().n == 1
    assert sorted(map(tuple, ops.bytes_per_client(flows).collect()), key=str) == sorted(
        [("A", 40, 5, 35), ("B", 40, 1, 41), ("C", 0, 0, 0), (None, 20, 2, 22)], key=str)
    assert ops.min_client_mss(flows).first().min_mss == 0
    assert tuple(ops.pct_min_window(flows).first()) == (2, 5, 40.0)
    assert tuple(ops.pct_flows_to_port(flows).first()) == (3, 5, 60.0)
    assert {r.port_s: r.pct for r in ops.server_port_byte_share(flows).collect()} == {80: 70.0, 443: 10.0, 22: 20.0}
    assert [tuple(r) for r in ops.top_uploaders(flows, 1).collect()] == [(1, "A", 40)]
    largest = {r.ip_c: tuple(r)[1:] for r in ops.top_uploader_largest_flow(flows).collect()}
    assert largest == {"A": (40, 30, 75.0, 30.0), "B": (40, 40, 100.0, 40.0), None: (20, 20, 100.0, 20.0),
                       "C": (0, 0, None, 0.0)}


def test_sessions_and_peaks_at_their_limits(spark):
    from tidepool.operators import flows as ops
    nan, gap = float("nan"), 1_800_000.0
    # Made-up connections: gaps of just the limit and a little more, touching and repeated connections, unusable times.
    rows = [("A", 0.0, 10.0, 1, None), ("A", gap, 5.0, 2, None), ("A", 2 * gap + 0.25, 5.0, None, 7), ("A", nan, 1.0, 9, 9),
            ("B", 100.0, 50.0, 1, 1), ("B", 150.0, 0.0, 1, 1), ("B", 150.0, 0.0, 1, 1), ("B", 151.0, -1.0, 1, 1),
            ("B", 200.0, 5.0, 1, 1), ("B", 201.0, 5.0, 1, 1), ("B", 202.0, 5.0, 1, 1), (None, 1.0, 1.0, 1, 1), ("C", None, 1.0, 1, 1)]
    flows = spark.createDataFrame(rows, "ip_c string, first_time_abs double, completion_time double, "
                                        "unique_bytes_c bigint, unique_bytes_s bigint")
    assert sorted(map(tuple, ops.client_sessions(flows).collect())) == [
        ("A", 0.0, gap, 2, 3, None), ("A", 2 * gap + 0.25, 2 * gap + 0.25, 1, None, 7), ("B", 100.0, 202.0, 7, 7, 7)]
    assert sorted(map(tuple, ops.peak_concurrent_connections(flows).collect())) == [("A", 1, 0.0), ("B", 3, 150.0)]


def test_one_busy_client_is_spread_over_stretches(spark):
    from pyspark.sql import functions as F
    from tidepool.operators import flows as ops
    # Made-up connections of one client: one starts every ms and stays open for 99 ms, with 5 more at ms 7000.
    flows = spark.range(10_005).select(
        F.lit("A").alias("ip_c"), F.when(F.col("id") < 10_000, F.col("id")).otherwise(7000).cast("double").alias("first_time_abs"),
        F.lit(99.0).alias("completion_time"))
    assert [tuple(r) for r in ops.peak_concurrent_connections(flows).collect()] == [("A", 105, 7000.0)]


def test_akamai_match_spans_line_breaks(spark):
    from pyspark.sql import functions as F
    from tidepool.operators import flows as ops
    # Made-up server names, one with a line break before the word.
    flows = _fixture(spark).withColumn("ssl_server_hello", F.lit("edge\nakamai.example"))
    assert ops.count_matching_connections(flows, pattern=fr.AKAMAI).first().n == 4


@pytest.mark.parametrize("which", ["small", "odd"])
def test_upload_quantiles_are_within_rank_error(spark, request, which):
    import bisect
    from tests.oracle import duck_rows
    tables_dir = request.getfixturevalue(which)
    got = {r.port_s: r for r in fr.approx_upload_quantiles_per_port(spark, tables_dir).collect()}
    values: dict = {}
    for port, v in duck_rows(tables_dir, "SELECT port_s, unique_bytes_c FROM tcp_flows WHERE unique_bytes_c IS NOT NULL"):
        values.setdefault(port, []).append(v)
    assert set(got) == set(values)
    for port, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[port]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = bisect.bisect_left(vs, est) + 1, bisect.bisect_right(vs, est)
            assert lo <= hi, "estimate must be one of the values"
            assert min(abs(r - q * n) for r in (lo, hi)) <= 0.01 * n + 1 or lo <= q * n <= hi


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_clients_estimate(spark, request, which):
    from tests.oracle import duck_rows
    tables_dir = request.getfixturevalue(which)
    got = {r.port_s: r.n_clients_est for r in fr.approx_distinct_clients_per_port(spark, tables_dir).collect()}
    exact = dict(duck_rows(tables_dir, "SELECT port_s, count(DISTINCT ip_c) FROM tcp_flows GROUP BY port_s"))
    assert set(got) == set(exact)
    for port, n in exact.items():
        assert got[port] == n if n < 100 else abs(got[port] - n) <= 0.05 * n
