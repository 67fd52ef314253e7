"""Flow-log text: typed parsing of raw lines, and a write-and-parse round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.plans import flow_reports as fr
from tidepool.sources.flow_log import FLOW_COLUMNS, FLOW_SCHEMA, flow_log_text, parse_flow_lines
from tests.oracle import assert_same, normalized


def test_schema_shape():
    types = [f.dataType.simpleString() for f in FLOW_SCHEMA.fields]
    assert len(FLOW_COLUMNS) == 113
    assert (types.count("int"), types.count("bigint"), types.count("double"),
            types.count("string"), types.count("binary")) == (77, 12, 18, 5, 1)
    assert FLOW_COLUMNS[0] == "ip_c" and FLOW_COLUMNS[44] == "ip_s" and FLOW_COLUMNS[-1] == "fqdn"


def test_round_trip_through_log_text(spark, small):
    flows = spark.read.parquet(f"{small}/tcp_flows.parquet").select(*FLOW_COLUMNS)
    clean = flows.where(~F.coalesce(F.col("fqdn"), F.lit("")).contains(" "))
    text = flow_log_text(clean)
    back = parse_flow_lines(text)
    # Text '-' stands for missing text, so null strings come back as '-'.
    expected = clean.select(*[F.coalesce(F.col(c), F.lit("-")).alias(c) if t.simpleString() == "string"
                              else F.col(c) for c, t in zip(FLOW_COLUMNS, [f.dataType for f in FLOW_SCHEMA.fields])])
    assert normalized(back.collect(), 15) == normalized(expected.collect(), 15)


def test_dirty_fields(spark):
    # Made-up log lines with a header, a blank line, short and long lines and bad numbers.
    base = ["10.0.0.1", "1.5"] + ["7"] * 111
    long_line = " " + " ".join(base) + " extra fields "
    short = "10.0.0.2 0x1f 99999999999 NaN"
    lines = spark.createDataFrame([("#ip_c:1 port_c:2",), ("",), (long_line,), (short,)], "line string")
    rows = parse_flow_lines(lines).collect()
    assert len(rows) == 2
    a, b = sorted(rows, key=lambda r: r.ip_c)
    assert a.port_c is None and a.packets_c == 7 and a.fqdn == "7" and a.dropbox_id is None
    assert a.first_time_abs == 7.0 and a.unique_bytes_s == 7
    assert b.port_c is None and b.packets_c is None and b.rst_c is None and b.unique_bytes_c is None


def test_registered_parse_keeps_every_data_line(spark, small):
    parsed = fr.tstat_flow_records(spark, small)
    lines = spark.read.parquet(f"{small}/tstat_lines.parquet")
    data = lines.where(~F.trim("line").startswith("#") & (F.length(F.trim("line")) > 0))
    assert parsed.count() == data.count()
    assert parsed.columns[:2] == ["log_file", "line_no"] and len(parsed.columns) == 115


@pytest.mark.parametrize("which", ["small", "odd"])
def test_faulty_lines_match_duckdb_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    found = fr.flow_log_quality(spark, tables_dir)
    assert found.count() > 0
    assert_same(found, tables_dir, fr.FLOW_LOG_QUALITY_SQL)
