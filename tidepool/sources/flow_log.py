"""TCP flow logs (one connection per row, 113 columns).

The log format is whitespace-free fields separated by single spaces, one connection per line,
with a header line starting with ``#``. Columns 1-44 describe the client (suffix ``_c``),
45-88 the same measures for the server (suffix ``_s``), and 89-113 the whole connection.
Missing text is the literal ``-``; unparsable fields load as null and extra fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Per-endpoint measures in log order, with their types (client and server share them).
ENDPOINT_STEMS: list[tuple[str, T.DataType]] = [
    ("ip", T.StringType()),
    ("port", T.IntegerType()), ("packets", T.IntegerType()), ("rst", T.IntegerType()),
    ("ack", T.IntegerType()), ("purack", T.IntegerType()),
    ("unique_bytes", T.LongType()),
    ("data_pkts", T.IntegerType()),
    ("data_bytes", T.LongType()),
    ("rexmit_pkts", T.IntegerType()),
    ("rexmit_bytes", T.LongType()),
    ("out_seq_pkts", T.IntegerType()), ("syn", T.IntegerType()), ("fin", T.IntegerType()),
    ("ws", T.IntegerType()), ("ts", T.IntegerType()), ("window_scale", T.IntegerType()),
    ("sack_req", T.IntegerType()), ("sack_sent", T.IntegerType()), ("mss", T.IntegerType()),
    ("max_seg_size", T.IntegerType()), ("min_seg_size", T.IntegerType()),
    ("win_max", T.IntegerType()), ("win_min", T.IntegerType()), ("win_zero", T.IntegerType()),
    ("cwin_max", T.LongType()), ("cwin_min", T.LongType()), ("initial_cwin", T.LongType()),
    ("average_rtt", T.DoubleType()), ("rtt_min", T.DoubleType()), ("rtt_max", T.DoubleType()),
    ("stdev_rtt", T.DoubleType()),
    ("rtt_count", T.IntegerType()), ("ttl_min", T.IntegerType()), ("ttl_max", T.IntegerType()),
    ("rtx_RTO", T.IntegerType()), ("rtx_FR", T.IntegerType()), ("reordering", T.IntegerType()),
    ("net_dup", T.IntegerType()), ("unknown_segments", T.IntegerType()),
    ("flow_control", T.IntegerType()), ("unnece_rtx_rto", T.IntegerType()),
    ("unnece_rtx_fr", T.IntegerType()), ("different_syn_seqno", T.IntegerType()),
]

# Whole-connection columns in log order, with their types.
SHARED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("completion_time", T.DoubleType()), ("first_time", T.DoubleType()),
    ("last_time", T.DoubleType()), ("C_first_payload", T.DoubleType()),
    ("S_first_payload", T.DoubleType()), ("C_last_payload", T.DoubleType()),
    ("S_last_payload", T.DoubleType()), ("C_first_ack", T.DoubleType()),
    ("S_first_ack", T.DoubleType()), ("first_time_abs", T.DoubleType()),
    ("c_internal", T.IntegerType()), ("s_internal", T.IntegerType()),
    ("connection_type", T.IntegerType()), ("p2p_type", T.IntegerType()),
    ("p2p_subtype", T.IntegerType()), ("ed2k_data", T.IntegerType()),
    ("ed2k_signaling", T.IntegerType()), ("ed2k_c2s", T.IntegerType()),
    ("ed2k_c2c", T.IntegerType()), ("ed2k_chat", T.IntegerType()),
    ("http_type", T.IntegerType()),
    ("ssl_client_hello", T.StringType()), ("ssl_server_hello", T.StringType()),
    ("dropbox_id", T.BinaryType()),
    ("fqdn", T.StringType()),
]


def flow_schema() -> T.StructType:
    """The 113-column flow schema in log order."""
    fields = [T.StructField(f"{stem}_c", t, True) for stem, t in ENDPOINT_STEMS]
    fields += [T.StructField(f"{stem}_s", t, True) for stem, t in ENDPOINT_STEMS]
    fields += [T.StructField(name, t, True) for name, t in SHARED_COLUMNS]
    return T.StructType(fields)


FLOW_SCHEMA = flow_schema()
FLOW_COLUMNS = [f.name for f in FLOW_SCHEMA.fields]


def load_flow_table(spark: SparkSession, path: str) -> DataFrame:
    """A flow table already stored typed (Parquet), read with the 113-column schema.

    Reading with the declared schema fails fast on a table of another shape, while selecting a
    few columns afterwards still prunes the scan to those columns.
    """
    return spark.read.schema(FLOW_SCHEMA).parquet(path)


def _typed_field(raw, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.BinaryType):
        return F.when(raw.rlike(r"\A(?:[0-9a-fA-F]{2})+\z"), F.unhex(raw))
    if isinstance(dtype, T.IntegerType):
        return F.when(raw.rlike(r"\A[+-]?[0-9]+\z"), raw.try_cast("int"))
    if isinstance(dtype, T.LongType):
        return F.when(raw.rlike(r"\A[+-]?[0-9]+\z"), raw.try_cast("bigint"))
    return raw.try_cast("double")


def parse_flow_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed flows from raw log lines held in a DataFrame column.

    Header lines (starting with ``#``) and blank lines give no row. Fields are split on single
    spaces after trimming the line; missing fields and fields that do not parse as their type
    become null; fields beyond the 113th are ignored. Integer columns accept only whole decimal
    numbers (``1.5``, ``1e3``, ``0x1f`` and values beyond the type's range are null). The binary
    column is read from hex text; ``-`` and other text give null.
    Other columns of ``lines`` are kept in front.
    """
    keep = [c for c in lines.columns if c != line_col]
    body = F.trim(F.col(line_col))
    rows = lines.where((F.length(body) > 0) & ~body.startswith("#")).withColumn(
        "_fields", F.split(body, " ")
    )
    return rows.select(*keep, *_typed_fields())


def _typed_fields() -> list[Column]:
    """The flow columns read from the array ``_fields``."""
    return [_typed_field(F.get("_fields", F.lit(i)), field.dataType).alias(field.name)
            for i, field in enumerate(FLOW_SCHEMA.fields)]


def flow_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed flows of the lines without a fault (see :func:`faulty_flow_lines`), with the other columns in front."""
    keep = [c for c in lines.columns if c != line_col]
    return _checked_lines(lines, line_col).where(F.col("reason").isNull()).select(*keep, *_typed_fields())


def faulty_flow_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The log lines that would lose values when parsed, with ``n_fields``, ``reason`` and ``bad_column``.

    ``reason`` is ``too_few_fields``, ``too_many_fields`` or ``not_integer``: a field of an integer
    column, the first of which ``bad_column`` names, is neither missing (empty or ``-``) nor a whole
    number within the column's type. Every single space separates two fields. Header lines and
    blank lines are not at fault.
    """
    return _checked_lines(lines, line_col).where(F.col("reason").isNotNull()).select(
        *lines.columns, "n_fields", "reason", "bad_column")


def _checked_lines(lines: DataFrame, line_col: str) -> DataFrame:
    """All lines that hold a record, with their ``_fields`` and, where they are at fault, the reason."""
    line, fields = F.col(line_col), F.col("_fields")
    names = F.array(*[F.lit(f.name) for f in FLOW_SCHEMA.fields])
    kinds = F.array(*[F.lit(f.dataType.simpleString()) for f in FLOW_SCHEMA.fields])

    def fault(field, i):
        number = F.when(F.get(kinds, i) == "int", field.try_cast("int")).otherwise(field.try_cast("bigint"))
        whole = field.rlike(r"\A-?[0-9]+\z") & number.isNotNull()
        return F.when(F.get(kinds, i).isin("int", "bigint") & ~(field.isin("", "-") | whole), F.get(names, i))

    width = len(FLOW_COLUMNS)
    return (
        lines.where(~line.startswith("#") & line.rlike(r"\S"))
        .withColumn("_fields", F.split(line, " ", -1)).withColumn("n_fields", F.size("_fields"))
        .withColumn("bad_column", F.when(F.col("n_fields") == width, F.get(
            F.filter(F.transform(fields, fault), lambda name: name.isNotNull()), F.lit(0))))
        .withColumn("reason", F.when(F.col("n_fields") < width, "too_few_fields")
                    .when(F.col("n_fields") > width, "too_many_fields")
                    .when(F.col("bad_column").isNotNull(), "not_integer"))
    )


def read_flow_log(spark: SparkSession, path: str) -> DataFrame:
    """Typed flows from flow-log text files (a file, folder or glob)."""
    return parse_flow_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def flow_log_text(flows: DataFrame) -> DataFrame:
    """Render typed flows back to log lines (``line``): fields joined by single spaces,
    nulls and missing text written as ``-`` and binary as lower-case hex."""
    parts = []
    for field in FLOW_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BinaryType):
            c = F.lower(F.hex(c))
        parts.append(F.coalesce(c.cast("string"), F.lit("-")))
    return flows.select(F.concat_ws(" ", *parts).alias("line"))
