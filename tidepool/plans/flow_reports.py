"""Flow-log jobs: the connection, traffic and port reports over ``tcp_flows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import approx
from tidepool.operators import flows as ops
from tidepool.plans import tables
from tidepool.session import materialize, work_dir
from tidepool.sources.flow_log import FLOW_SCHEMA, faulty_flow_lines, parse_flow_lines
from tidepool.sources.flow_store import load_flow_files, read_flow_store
from tidepool.sources.sinks import write_key_value_text


def connections_per_client(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           num_parts: int | None = None) -> DataFrame:
    """Connections per client IP, also written as ``ip_c TAB n`` text part files."""
    counts = materialize(ops.connections_per_client(tables.flows(spark, tables_dir)))
    write_key_value_text(counts, out_dir or work_dir(spark, "connections_per_client"), ["ip_c"], ["n"],
                         num_parts)
    return counts


CONNECTIONS_PER_CLIENT_SQL = """
SELECT ip_c, CAST(count(ip_c) AS BIGINT) AS n FROM tcp_flows GROUP BY ip_c
"""


def connections_excluding_port(spark: SparkSession, tables_dir: str, port: int = 5590) -> DataFrame:
    """Connections per client IP, leaving out client port ``port`` and unknown ports."""
    return ops.connections_excluding_port(tables.flows(spark, tables_dir), port)


CONNECTIONS_EXCLUDING_PORT_SQL = """
SELECT ip_c, CAST(count(ip_c) AS BIGINT) AS n FROM tcp_flows
WHERE port_c IS NOT NULL AND port_c <> 5590 GROUP BY ip_c
"""


# Server hellos naming akamai: the lower-case word anywhere in the value ("." also matches line
# breaks, so the whole-string match is the same as containing the word).
AKAMAI = "(?s).*akamai.*"


def count_akamai_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections whose TLS server hello contains ``akamai`` (case-sensitive)."""
    return ops.count_matching_connections(tables.flows(spark, tables_dir), "ssl_server_hello", AKAMAI)


COUNT_AKAMAI_CONNECTIONS_SQL = """
SELECT CAST(count(ip_c) AS BIGINT) AS n FROM tcp_flows
WHERE regexp_full_match(ssl_server_hello, '(?s).*akamai.*')
"""


def bytes_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded, downloaded and total bytes per client IP."""
    return ops.bytes_per_client(tables.flows(spark, tables_dir))


BYTES_PER_CLIENT_SQL = """
SELECT ip_c, CAST(sum(unique_bytes_c) AS BIGINT) AS up_bytes,
       CAST(sum(unique_bytes_s) AS BIGINT) AS down_bytes,
       CAST(sum(unique_bytes_c + unique_bytes_s) AS BIGINT) AS total_bytes
FROM tcp_flows GROUP BY ip_c
"""


def top_uploaders(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` clients that uploaded the most bytes."""
    return ops.top_uploaders(tables.flows(spark, tables_dir), k)


TOP_UPLOADERS_SQL = """
WITH g AS (SELECT ip_c, CAST(sum(unique_bytes_c) AS BIGINT) AS up_bytes FROM tcp_flows GROUP BY ip_c),
r AS (SELECT CAST(row_number() OVER (ORDER BY up_bytes DESC NULLS LAST, ip_c ASC NULLS LAST) AS INTEGER)
             AS rank, ip_c, up_bytes FROM g)
SELECT rank, ip_c, up_bytes FROM r WHERE rank <= 100
"""


def top_uploader_largest_flow(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """For each top uploader, its largest upload and that upload's share of the client's and
    of all uploaded bytes."""
    return ops.top_uploader_largest_flow(tables.flows(spark, tables_dir), k)


TOP_UPLOADER_LARGEST_FLOW_SQL = """
WITH g AS (SELECT ip_c, CAST(sum(unique_bytes_c) AS BIGINT) AS up_bytes,
                  CAST(max(unique_bytes_c) AS BIGINT) AS max_flow_bytes
           FROM tcp_flows GROUP BY ip_c),
top AS (SELECT * FROM g ORDER BY up_bytes DESC NULLS LAST, ip_c ASC NULLS LAST LIMIT 100)
SELECT ip_c, up_bytes, max_flow_bytes,
       CAST(100.0 AS DOUBLE) * max_flow_bytes / CAST(NULLIF(up_bytes, 0) AS DOUBLE) AS pct_of_client,
       CAST(100.0 AS DOUBLE) * max_flow_bytes
         / CAST(NULLIF((SELECT sum(unique_bytes_c) FROM tcp_flows), 0) AS DOUBLE) AS pct_of_all
FROM top
"""


def min_client_mss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest client MSS of any connection."""
    return ops.min_client_mss(tables.flows(spark, tables_dir))


MIN_CLIENT_MSS_SQL = "SELECT min(mss_c) AS min_mss FROM tcp_flows"


def pct_min_window_1460(spark: SparkSession, tables_dir: str, window: int = 1460) -> DataFrame:
    """Share of connections whose minimum client window is ``window``."""
    return ops.pct_min_window(tables.flows(spark, tables_dir), window)


PCT_MIN_WINDOW_1460_SQL = """
SELECT CAST(count_if(win_min_c = 1460) AS BIGINT) AS n_match, CAST(count(*) AS BIGINT) AS n_total,
       CAST(100.0 AS DOUBLE) * count_if(win_min_c = 1460) / CAST(NULLIF(count(*), 0) AS DOUBLE) AS pct
FROM tcp_flows
"""


def pct_flows_to_port_80(spark: SparkSession, tables_dir: str, port: int = 80) -> DataFrame:
    """Share of connections to server port ``port``."""
    return ops.pct_flows_to_port(tables.flows(spark, tables_dir), port)


PCT_FLOWS_TO_PORT_80_SQL = """
SELECT CAST(count_if(port_s = 80) AS BIGINT) AS n_match, CAST(count(*) AS BIGINT) AS n_total,
       CAST(100.0 AS DOUBLE) * count_if(port_s = 80) / CAST(NULLIF(count(*), 0) AS DOUBLE) AS pct
FROM tcp_flows
"""


def server_port_byte_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each server port's share of all bytes received by server ports (uploads)."""
    return ops.server_port_byte_share(tables.flows(spark, tables_dir))


SERVER_PORT_BYTE_SHARE_SQL = """
WITH g AS (SELECT port_s, CAST(sum(unique_bytes_c) AS BIGINT) AS bytes FROM tcp_flows GROUP BY port_s)
SELECT port_s, bytes,
       CAST(100.0 AS DOUBLE) * bytes / CAST(NULLIF((SELECT sum(bytes) FROM g), 0) AS DOUBLE) AS pct
FROM g
"""


def client_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client connections, traffic, largest upload and distinct servers."""
    return ops.client_traffic_report(tables.flows(spark, tables_dir))


CLIENT_TRAFFIC_REPORT_SQL = """
SELECT ip_c, CAST(count(ip_c) AS BIGINT) AS n,
       CAST(sum(unique_bytes_c) AS BIGINT) AS up_bytes,
       CAST(sum(unique_bytes_s) AS BIGINT) AS down_bytes,
       CAST(sum(unique_bytes_c + unique_bytes_s) AS BIGINT) AS total_bytes,
       CAST(max(unique_bytes_c) AS BIGINT) AS max_flow_bytes,
       CAST(100.0 AS DOUBLE) * max(unique_bytes_c) / CAST(NULLIF(sum(unique_bytes_c), 0) AS DOUBLE)
         AS pct_of_client,
       CAST(count(DISTINCT ip_s) AS BIGINT) AS n_servers
FROM tcp_flows GROUP BY ip_c
"""


def port_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server port: flows and their share, uploaded bytes and their share, clients."""
    return ops.port_traffic_summary(tables.flows(spark, tables_dir))


PORT_TRAFFIC_SUMMARY_SQL = """
WITH g AS (SELECT port_s, CAST(count(*) AS BIGINT) AS n_flows,
                  CAST(sum(unique_bytes_c) AS BIGINT) AS bytes,
                  CAST(count(DISTINCT ip_c) AS BIGINT) AS n_clients
           FROM tcp_flows GROUP BY port_s)
SELECT port_s, n_flows,
       CAST(100.0 AS DOUBLE) * n_flows / CAST(NULLIF((SELECT sum(n_flows) FROM g), 0) AS DOUBLE) AS pct_flows,
       bytes,
       CAST(100.0 AS DOUBLE) * bytes / CAST(NULLIF((SELECT sum(bytes) FROM g), 0) AS DOUBLE) AS pct_bytes,
       n_clients
FROM g
"""


def flow_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row dashboard of the whole flow log."""
    return ops.flow_overview(tables.flows(spark, tables_dir), akamai_pattern=AKAMAI)


FLOW_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_flows,
       CAST(count(DISTINCT ip_c) AS BIGINT) AS n_clients,
       CAST(count_if(regexp_full_match(ssl_server_hello, '(?s).*akamai.*') AND ip_c IS NOT NULL) AS BIGINT)
         AS n_akamai,
       min(mss_c) AS min_mss,
       CAST(100.0 AS DOUBLE) * count_if(win_min_c = 1460) / CAST(NULLIF(count(*), 0) AS DOUBLE) AS pct_win_1460,
       CAST(100.0 AS DOUBLE) * count_if(port_s = 80) / CAST(NULLIF(count(*), 0) AS DOUBLE) AS pct_port_80,
       CAST(sum(unique_bytes_c) AS BIGINT) AS up_bytes,
       CAST(sum(unique_bytes_s) AS BIGINT) AS down_bytes
FROM tcp_flows
"""


def top_client_server_pairs(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` client-server pairs that exchanged the most bytes."""
    return ops.top_client_server_pairs(tables.flows(spark, tables_dir), k)


TOP_CLIENT_SERVER_PAIRS_SQL = """
WITH g AS (SELECT ip_c, ip_s, CAST(count(*) AS BIGINT) AS n_flows,
                  CAST(sum(unique_bytes_c + unique_bytes_s) AS BIGINT) AS total_bytes
           FROM tcp_flows GROUP BY ip_c, ip_s),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC NULLS LAST, ip_c ASC NULLS LAST,
                                      ip_s ASC NULLS LAST) AS INTEGER) AS rank, * FROM g)
SELECT rank, ip_c, ip_s, n_flows, total_bytes FROM r WHERE rank <= 100
"""


def tls_server_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections and distinct clients per TLS server name."""
    return ops.tls_server_name_counts(tables.flows(spark, tables_dir))


TLS_SERVER_NAME_COUNTS_SQL = """
SELECT ssl_server_hello, CAST(count(*) AS BIGINT) AS n_flows, CAST(count(DISTINCT ip_c) AS BIGINT) AS n_clients
FROM tcp_flows WHERE ssl_server_hello IS NOT NULL AND ssl_server_hello <> '-'
GROUP BY ssl_server_hello
"""


def hourly_client_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections and bytes per client per UTC hour of connection start."""
    return ops.hourly_client_traffic(tables.flows(spark, tables_dir))


HOURLY_CLIENT_TRAFFIC_SQL = """
WITH t AS (SELECT ip_c, unique_bytes_c, unique_bytes_s,
                  CAST(floor(first_time_abs * 1000.0) AS BIGINT) AS us
           FROM tcp_flows WHERE first_time_abs IS NOT NULL AND NOT isnan(first_time_abs)
             AND NOT isinf(first_time_abs))
SELECT ip_c, make_timestamp(us - us % 3600000000 - CASE WHEN us % 3600000000 < 0 THEN 3600000000 ELSE 0 END)
         AS hour,
       CAST(count(*) AS BIGINT) AS n_flows,
       CAST(sum(unique_bytes_c) AS BIGINT) AS up_bytes,
       CAST(sum(unique_bytes_s) AS BIGINT) AS down_bytes
FROM t GROUP BY 1, 2
"""


def client_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each client's sessions of activity, separated by more than ``gap_ms`` without a new connection."""
    return ops.client_sessions(tables.flows(spark, tables_dir), gap_ms)


CLIENT_SESSIONS_SQL = """
WITH f AS (SELECT ip_c, first_time_abs AS t, unique_bytes_c AS up, unique_bytes_s AS down,
                  first_time_abs - lag(first_time_abs) OVER (PARTITION BY ip_c ORDER BY first_time_abs) AS idle
           FROM tcp_flows WHERE ip_c IS NOT NULL AND first_time_abs IS NOT NULL AND NOT isnan(first_time_abs)),
s AS (SELECT *, count(*) FILTER (idle IS NULL OR idle > 1800000) OVER (PARTITION BY ip_c ORDER BY t) AS session FROM f)
SELECT ip_c, min(t) AS start_ms, max(t) AS last_start_ms, CAST(count(*) AS BIGINT) AS n_flows,
       CAST(sum(up) AS BIGINT) AS up_bytes, CAST(sum(down) AS BIGINT) AS down_bytes
FROM s GROUP BY ip_c, session
"""


def peak_concurrent_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most connections each client had open at the same moment, and when it first had them."""
    return ops.peak_concurrent_connections(tables.flows(spark, tables_dir))


PEAK_CONCURRENT_CONNECTIONS_SQL = """
WITH f AS (SELECT ip_c, first_time_abs AS a, first_time_abs + completion_time AS z FROM tcp_flows
           WHERE ip_c IS NOT NULL AND first_time_abs IS NOT NULL AND NOT isnan(first_time_abs)
             AND completion_time >= 0 AND NOT isnan(completion_time)),
n AS (SELECT x.ip_c, x.a, count(*) AS n FROM (SELECT DISTINCT ip_c, a FROM f) x
      JOIN f y ON y.ip_c = x.ip_c AND y.a <= x.a AND y.z >= x.a GROUP BY x.ip_c, x.a)
SELECT ip_c, CAST(max(n) AS BIGINT) AS peak, arg_min(a, (-n, a)) AS peak_at_ms FROM n GROUP BY ip_c
"""


def regular_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each client returns to the same server port, to find automatic traffic."""
    return ops.regular_connections(tables.flows(spark, tables_dir))


_KNOWN_STARTS = """
SELECT DISTINCT ip_c, ip_s, port_s, first_time_abs AS ms FROM tcp_flows
WHERE ip_c IS NOT NULL AND ip_s IS NOT NULL AND isfinite(first_time_abs)"""

REGULAR_CONNECTIONS_SQL = f"""
WITH gaps AS (
  SELECT *, ms - lag(ms) OVER (PARTITION BY ip_c, ip_s, port_s ORDER BY ms) AS gap
  FROM ({_KNOWN_STARTS} AND port_s IS NOT NULL)),
typical AS (SELECT ip_c, ip_s, port_s, count(*) AS n_starts, median(gap) AS median_gap_ms
            FROM gaps GROUP BY ALL HAVING count(*) >= 3)
SELECT ip_c, ip_s, port_s, n_starts, median_gap_ms, median(abs(gap - median_gap_ms)) AS jitter_ms
FROM gaps JOIN typical USING (ip_c, ip_s, port_s) GROUP BY ALL
"""


def server_sweeps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients by the most servers they contacted within an hour, to find scans and worms."""
    return ops.server_sweeps(tables.flows(spark, tables_dir))


SERVER_SWEEPS_SQL = f"""
WITH starts AS ({_KNOWN_STARTS}),
counts AS (SELECT a.ip_c, a.ms, count(DISTINCT b.ip_s) AS n
           FROM (SELECT DISTINCT ip_c, ms FROM starts) a
           JOIN starts b ON a.ip_c = b.ip_c AND b.ms >= a.ms AND b.ms - a.ms <= 3600000 GROUP BY ALL)
SELECT ip_c, max(n) AS max_servers, arg_min(ms, (-n, ms)) AS start_ms FROM counts GROUP BY ip_c
"""


def client_min_window_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per minimum client window value and their share."""
    return ops.client_min_window_distribution(tables.flows(spark, tables_dir))


CLIENT_MIN_WINDOW_DISTRIBUTION_SQL = """
SELECT win_min_c, CAST(count(*) AS BIGINT) AS n,
       CAST(100.0 AS DOUBLE) * count(*) / CAST((SELECT count(*) FROM tcp_flows) AS DOUBLE) AS pct
FROM tcp_flows GROUP BY win_min_c
"""


def approx_distinct_clients_per_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client IPs per server port, in bounded memory per group."""
    flows = tables.flows(spark, tables_dir).select("port_s", "ip_c")
    return approx.approx_distinct(flows, ["port_s"], "ip_c", "n_clients_est")


def approx_upload_quantiles_per_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of uploaded bytes per server port."""
    return ops.upload_quantiles_per_port(tables.flows(spark, tables_dir))


def tstat_flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flow records parsed from raw flow-log lines (``tstat_lines``), keyed by file and
    line number: header and blank lines dropped, unparsable fields null."""
    lines = tables.read_table(spark, tables_dir, "tstat_lines").select("log_file", "line_no", "line")
    return parse_flow_lines(lines)


def flow_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines that loading would damage, and why; their text is kept in the written quarantine table."""
    lines = tables.read_table(spark, tables_dir, "tstat_lines").select("line_id", "log_file", "line_no", "line")
    return materialize(faulty_flow_lines(lines), "flow-log-quarantine").drop("line")


def flow_store_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Flows and traffic per log file and day in the store, after loading the log files that it lacks."""
    store = store_dir or work_dir(spark, "flow-store")
    load_flow_files(tables.read_table(spark, tables_dir, "tstat_lines").select("log_file", "line_no", "line"), store)
    return read_flow_store(spark, store).groupBy("log_file", "day").agg(
        F.count(F.lit(1)).alias("n_flows"), F.sum("unique_bytes_c").alias("up_bytes"), F.sum("unique_bytes_s").alias("down_bytes"))


_INTEGER_COLUMNS = {
    kind: ", ".join(str(i) for i, f in enumerate(FLOW_SCHEMA.fields, 1) if f.dataType.simpleString() == kind)
    for kind in ("int", "bigint")
}
FLOW_LOG_QUALITY_SQL = f"""
WITH l AS (SELECT line_id, log_file, line_no, string_split(line, ' ') AS f FROM tstat_lines
           WHERE line NOT LIKE '#%' AND regexp_matches(line, '\\S')),
x AS (SELECT line_id, unnest(f) AS v, unnest(range(1, 114)) AS i FROM l WHERE len(f) = 113),
b AS (SELECT line_id, min(i) AS i FROM x
      WHERE v NOT IN ('', '-') AND (
        (i IN ({_INTEGER_COLUMNS["int"]}) AND (NOT regexp_full_match(v, '-?[0-9]+') OR TRY_CAST(v AS INTEGER) IS NULL))
        OR (i IN ({_INTEGER_COLUMNS["bigint"]}) AND (NOT regexp_full_match(v, '-?[0-9]+') OR TRY_CAST(v AS BIGINT) IS NULL)))
      GROUP BY line_id)
SELECT line_id, log_file, line_no, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN len(f) < 113 THEN 'too_few_fields' WHEN len(f) > 113 THEN 'too_many_fields' ELSE 'not_integer' END AS reason,
       {[f.name for f in FLOW_SCHEMA.fields]}[i] AS bad_column
FROM l LEFT JOIN b USING (line_id) WHERE len(f) <> 113 OR i IS NOT NULL
"""

_AT = {f.name: i for i, f in enumerate(FLOW_SCHEMA.fields, 1)}
FLOW_STORE_LOAD_SQL = f"""
WITH bad AS ({FLOW_LOG_QUALITY_SQL}),
good AS (SELECT log_file, string_split(line, ' ') AS f FROM tstat_lines
         WHERE line NOT LIKE '#%' AND regexp_matches(line, '\\S') AND line_id NOT IN (SELECT line_id FROM bad)),
typed AS (SELECT log_file, TRY_CAST(f[{_AT["first_time_abs"]}] AS DOUBLE) AS ms,
                 TRY_CAST(f[{_AT["unique_bytes_c"]}] AS BIGINT) AS up, TRY_CAST(f[{_AT["unique_bytes_s"]}] AS BIGINT) AS down
          FROM good)
SELECT log_file, CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999.9
                      THEN DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) END AS day,
       count(*) AS n_flows, CAST(sum(up) AS BIGINT) AS up_bytes, CAST(sum(down) AS BIGINT) AS down_bytes
FROM typed GROUP BY ALL
"""
