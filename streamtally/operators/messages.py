"""Kafka-shaped messages: text decoding and registry-framed Avro decoding.

A message table has Spark's Kafka source columns (binary ``key`` and
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), whether it comes from a live topic or landed files.

Avro values are framed as byte ``0``, a 4-byte big-endian schema id, then
the binary body in that writer schema. Decoding resolves output fields by
name, so records written with different schema versions land in one typed
table. Schemas come from the registry table, which is small and bounded
(one row per registered schema); it is read to the driver once and shipped
to the decoding tasks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions import avro_binary
from streamtally.sources.tables import spread

# The decoder runs in Python workers, which need not have this package
# installed: its functions travel with the task by value.
cloudpickle.register_pickle_by_value(avro_binary)

# Reasons a value cannot be decoded, in the order they are checked.
REASONS = ("null_value", "short_frame", "bad_magic", "unknown_schema", "bad_body")

# Fields of a process-metric record, resolved by name in every writer schema.
METRIC_FIELDS: list[tuple[str, str]] = [
    ("javaprocessname", "string"),
    ("processid", "int"),
    ("cpuconsumed", "double"),
    ("memoryconsumed", "long"),
    ("hostname", "string"),
    ("threads", "int"),
    ("collected_at", "timestamp_millis"),
    ("note", "string"),
]

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "timestamp_millis": T.LongType(),
}


def load_registry(spark: SparkSession, registry: DataFrame) -> dict[int, str]:
    """``{schema_id: schema_json}`` from a registry table."""
    return {int(r.schema_id): r.schema_json for r in registry.select("schema_id", "schema_json").collect()}


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.StringType):
        return pa.large_string()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    raise TypeError(f"unsupported pass-through type {t}")


def decode_avro(
    df: DataFrame,
    schemas: dict[int, str],
    fields: Sequence[tuple[str, str]] = METRIC_FIELDS,
    value: str = "value",
    key: str | None = "key",
    keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
) -> DataFrame:
    """Decode framed Avro values (and keys) into typed columns.

    Adds ``schema_id`` (the framed id; null for frames under 5 bytes),
    ``reason`` (null when the value decoded completely, else one of
    :data:`REASONS`), ``key_name`` (the key decoded as a string, null when
    absent or undecodable) and one column per entry of ``fields``. Columns in
    ``keep`` pass through. The decode runs in Arrow batches on executors.
    """
    keep = list(keep)
    ts_cols = {c for c in keep if isinstance(df.schema[c].dataType, T.TimestampType)}
    inp = df.select(
        *[F.unix_micros(c).alias(c) if c in ts_cols else F.col(c) for c in keep],
        F.col(value).alias("__value"),
        (F.col(key) if key else F.lit(None).cast("binary")).alias("__key"),
    )
    pass_types = {c: inp.schema[c].dataType for c in keep}
    out_fields = [T.StructField(c, pass_types[c]) for c in keep] + [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("key_name", T.StringType()),
    ] + [T.StructField(name, _SPARK_TYPES[kind]) for name, kind in fields]
    out_schema = T.StructType(out_fields)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_fields])
    field_list = list(fields)
    registry = dict(schemas)

    def decode_batches(batches):
        compiled = {sid: avro_binary.compile_fields(json.loads(text)) for sid, text in registry.items()}
        for batch in batches:
            ids, reasons, columns = avro_binary.decode_frames(compiled, batch.column("__value"), field_list)
            _, _, names = avro_binary.decode_frames(compiled, batch.column("__key"), [(avro_binary.WHOLE, "string")])
            arrays = [*[batch.column(c) for c in keep], ids, reasons, *names, *columns]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow_schema)], schema=arrow_schema)

    decoded = spread(inp).mapInArrow(decode_batches, out_schema)
    restore = {c: F.timestamp_micros(c) for c in ts_cols}
    restore.update({name: F.timestamp_millis(name) for name, kind in field_list if kind == "timestamp_millis"})
    return decoded.withColumns(restore) if restore else decoded


def _java_style(sci: F.Column, value: F.Column) -> F.Column:
    """JVM-style text from ``%.Ne`` text: plain in [1e-3, 1e7), else ``d.dddE<n>``."""
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_extract(sci, r"^-?([0-9.]+)e", 1), r"\.", "")
    digits = F.regexp_replace(digits, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    rest = F.substring(digits, 2, 400)
    frac_sci = F.when(rest == "", F.lit("0")).otherwise(rest)
    scientific = F.concat(F.substring(digits, 1, 1), F.lit("."), frac_sci, F.lit("E"), exp.cast("string"))
    int_part = F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0")
    frac_plain = F.coalesce(F.nullif(F.substring(digits, exp + 2, 400), F.lit("")), F.lit("0"))
    plain_pos = F.concat(int_part, F.lit("."), frac_plain)
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_pos).otherwise(plain_neg)
    a = F.abs(value)
    return F.concat(sign, F.when((a >= 1e-3) & (a < 1e7), plain).otherwise(scientific))


def render_double(c) -> F.Column:
    """Text of a double: the shortest digits that read back to the same value.

    Plain for magnitudes in [1e-3, 1e7) or zero, else ``d.dddE<n>``, as the
    JVM prints doubles. ``CAST(x AS STRING)`` gives this except for rare
    values where the JVM prints 16 or 17 digits that are not the shortest.
    For those the value is rounded to 15, then 16 significant digits and the
    first that parses back is kept, trailing zeros dropped: a double is
    within half an ulp of any shorter decimal that reads back to it, so the
    15-digit rounding is that decimal padded with zeros.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    sig = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"\.", "")
    sig = F.regexp_replace(F.regexp_replace(sig, "^0+", ""), "0+$", "")
    shortest = F.lit(None).cast("string")
    for p in (15, 14):
        sci = F.format_string(f"%.{p}e", col)
        shortest = F.when(sci.cast("double") == col, sci).otherwise(shortest)
    fixed = _java_style(shortest, col)
    finite = ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
    return F.when(finite & (F.length(sig) >= 16), F.coalesce(fixed, text)).otherwise(text)


def project_as_strings(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Project decoded fields as text: strings as they are, integers in plain
    decimal, doubles as shortest round-trip digits (see :func:`render_double`)."""
    cols = []
    for name in fields:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            cols.append(render_double(name).alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return df.select(*keep, *cols)
