"""Reader for the Avro binary encoding, used inside Arrow batches on executors.

Spark's ``from_avro`` needs the ``spark-avro`` package; where it is absent
the message jobs decode values with this reader inside ``mapInArrow``. It
follows the Avro specification's binary encoding: zig-zag varints for int
and long, little-endian IEEE floats, length-prefixed bytes and strings,
records field by field, unions as a branch index then the value, enums as
an index, arrays and maps as counted blocks, and fixed as raw bytes.

Whole Arrow batches are decoded field by field: numpy reads a field of all
records of one schema at once. Only fields of rarer types (arrays, maps,
enums, fixed, nested records and the like) are read value by value, by nested
closures ``read(buf, pos) -> (value, pos)`` that a schema is compiled into; a
truncated value raises :class:`AvroDecodeError` there.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa

Reader = Callable[[bytes, int], tuple[Any, int]]


class AvroDecodeError(ValueError):
    """The bytes do not hold a complete value of the schema."""


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    n = len(buf)
    while True:
        if pos >= n:
            raise AvroDecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint too long")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    v, pos = _read_long(buf, pos)
    if not -(1 << 31) <= v < (1 << 31):
        raise AvroDecodeError("int out of range")
    return v, pos


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    size, pos = _read_long(buf, pos)
    end = pos + size
    if size < 0 or end > len(buf):
        raise AvroDecodeError("truncated bytes")
    return bytes(buf[pos:end]), end


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    raw, pos = _read_bytes(buf, pos)
    try:
        return raw.decode("utf-8"), pos
    except UnicodeDecodeError as exc:
        raise AvroDecodeError("invalid utf-8 in string") from exc


def _read_double(buf: bytes, pos: int) -> tuple[float, int]:
    if pos + 8 > len(buf):
        raise AvroDecodeError("truncated double")
    return struct.unpack_from("<d", buf, pos)[0], pos + 8


def _read_float(buf: bytes, pos: int) -> tuple[float, int]:
    if pos + 4 > len(buf):
        raise AvroDecodeError("truncated float")
    return struct.unpack_from("<f", buf, pos)[0], pos + 4


def _read_boolean(buf: bytes, pos: int) -> tuple[bool, int]:
    if pos >= len(buf):
        raise AvroDecodeError("truncated boolean")
    return buf[pos] != 0, pos + 1


def _read_null(buf: bytes, pos: int) -> tuple[None, int]:
    return None, pos


_PRIMITIVES: dict[str, Reader] = {
    "null": _read_null,
    "boolean": _read_boolean,
    "int": _read_int,
    "long": _read_long,
    "float": _read_float,
    "double": _read_double,
    "bytes": _read_bytes,
    "string": _read_string,
}


def compile_schema(schema: Any, names: dict[str, Reader] | None = None) -> Reader:
    """Compile a parsed Avro schema (JSON value) into a reader."""
    names = {} if names is None else names
    if isinstance(schema, str):
        if schema in _PRIMITIVES:
            return _PRIMITIVES[schema]
        if schema in names:
            return lambda buf, pos: names[schema](buf, pos)
        raise ValueError(f"unknown Avro type {schema!r}")
    if isinstance(schema, list):
        branches = [compile_schema(s, names) for s in schema]

        def read_union(buf: bytes, pos: int):
            idx, pos = _read_long(buf, pos)
            if not 0 <= idx < len(branches):
                raise AvroDecodeError("union branch out of range")
            return branches[idx](buf, pos)

        return read_union
    kind = schema.get("type")
    if kind in _PRIMITIVES:
        return _PRIMITIVES[kind]
    if kind == "record" or kind == "error":
        fields: list[tuple[str, Reader]] = []

        def read_record(buf: bytes, pos: int):
            out = {}
            for name, reader in fields:
                out[name], pos = reader(buf, pos)
            return out, pos

        _register(schema, names, read_record)
        fields.extend((f["name"], compile_schema(f["type"], names)) for f in schema["fields"])
        return read_record
    if kind == "enum":
        symbols = list(schema["symbols"])

        def read_enum(buf: bytes, pos: int):
            idx, pos = _read_long(buf, pos)
            if not 0 <= idx < len(symbols):
                raise AvroDecodeError("enum index out of range")
            return symbols[idx], pos

        _register(schema, names, read_enum)
        return read_enum
    if kind == "fixed":
        size = int(schema["size"])

        def read_fixed(buf: bytes, pos: int):
            if pos + size > len(buf):
                raise AvroDecodeError("truncated fixed")
            return bytes(buf[pos : pos + size]), pos + size

        _register(schema, names, read_fixed)
        return read_fixed
    if kind in ("array", "map"):
        item = compile_schema(schema["items" if kind == "array" else "values"], names)

        def read_blocks(buf: bytes, pos: int):
            items: list = []
            while True:
                count, pos = _read_long(buf, pos)
                if count == 0:
                    break
                if count < 0:
                    count = -count
                    _, pos = _read_long(buf, pos)
                for _ in range(count):
                    if kind == "map":
                        k, pos = _read_string(buf, pos)
                        v, pos = item(buf, pos)
                        items.append((k, v))
                    else:
                        v, pos = item(buf, pos)
                        items.append(v)
            return (dict(items) if kind == "map" else items), pos

        return read_blocks
    raise ValueError(f"unsupported Avro schema {schema!r}")


def _register(schema: dict, names: dict[str, Reader], reader: Reader) -> None:
    name = schema.get("name")
    if not name:
        return
    names[name] = reader
    ns = schema.get("namespace")
    if ns and "." not in name:
        names[f"{ns}.{name}"] = reader


class Cursor:
    """Places in the bodies of many records, which are read field by field for all records at once.

    ``rows`` arguments hold the numbers of the records to read; results have
    a value for every record. Records that turn out incomplete leave ``good``.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, stop: np.ndarray):
        self.data, self.at, self.stop = data, at.copy(), stop
        self.good = np.ones(len(at), dtype=bool)

    def holding(self, rows: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Those of ``rows`` that have ``size`` more bytes."""
        size = np.broadcast_to(size, self.at.shape)[rows]
        enough = self.good[rows] & (size >= 0) & (size <= self.stop[rows] - self.at[rows])
        self.good[rows[~enough]] = False
        return rows[enough]

    def longs(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(self.at), dtype=np.uint64)
        for shift in range(0, 70, 7):
            rows = self.holding(rows, 1)
            byte = self.data[self.at[rows]]
            self.at[rows] += 1
            found[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            rows = rows[byte > 0x7F]
            if not len(rows):
                break
        self.good[rows] = False
        return (found >> np.uint64(1)).view(np.int64) ^ -(found & np.uint64(1)).view(np.int64)

    def doubles(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(self.at))
        rows = self.holding(rows, 8)
        found[rows] = self.data[self.at[rows, None] + np.arange(8)].view("<f8")[:, 0]
        self.at[rows] += 8
        return found

    def texts(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of strings in ``data``."""
        size = self.longs(rows)
        rows = self.holding(rows, size)
        start = self.at.copy()
        self.at[rows] += size[rows]
        try:
            text_array(self.data, start[rows], size[rows], np.ones(len(rows), dtype=bool))
        except pa.ArrowInvalid:
            for row in rows:
                try:
                    self.data[start[row] : self.at[row]].tobytes().decode("utf-8")
                except UnicodeDecodeError:
                    self.good[row] = False
        return start, size


def text_array(data: np.ndarray, start: np.ndarray, size: np.ndarray, valid: np.ndarray) -> pa.Array:
    """Strings that lie in ``data``; raises an error if one isn't UTF-8."""
    size = np.where(valid, size, 0)
    ends = np.r_[0, np.cumsum(size)]
    content = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
    buffers = [pa.py_buffer(b) for b in (np.packbits(valid, bitorder="little"), ends, content)]
    return pa.Array.from_buffers(pa.large_binary(), len(size), buffers).cast(pa.large_string())


class Column:
    """Values of one output field, put in by the readers of its writer types; what doesn't fit ``kind`` stays null."""

    def __init__(self, kind: str, data: np.ndarray, n: int):
        self.kind, self.data = kind, data
        self.valid = np.zeros(n, dtype=bool)
        self.values = np.zeros(n, dtype=np.float64 if kind == "double" else np.int64)  # of a text: where it starts
        self.size = np.zeros(n, dtype=np.int64)
        self.single: dict[int, str] = {}  # texts that don't lie in ``data``

    def put_numbers(self, places: np.ndarray, values: np.ndarray) -> None:
        if self.kind == "string" or (self.kind != "double" and values.dtype.kind == "f"):
            return
        self.values[places] = values
        self.valid[places] = (values == values.astype(np.int32)) if self.kind == "int" else True

    def put_texts(self, places: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        if self.kind == "string":
            self.values[places], self.size[places], self.valid[places] = start, size, True

    def put_one(self, place: int, value: Any) -> None:
        if isinstance(value, str) and self.kind == "string":
            self.single[place] = value
            self.valid[place] = True
        elif isinstance(value, (int, float)) and not isinstance(value, bool):
            self.put_numbers(np.array([place]), np.array([value]))

    def array(self) -> pa.Array:
        if self.kind != "string":
            kind = {"int": pa.int32(), "double": pa.float64()}.get(self.kind, pa.int64())
            return pa.array(np.where(self.valid, self.values, 0), mask=~self.valid).cast(kind)
        for place in self.single:
            self.size[place] = 0
        texts = text_array(self.data, self.values, self.size, self.valid)
        if not self.single:
            return texts
        return pa.array([self.single.get(i, t) if v else None for i, (t, v) in enumerate(zip(texts.to_pylist(), self.valid))], pa.large_string())


# Reads one field of the records ``rows``, which stand at ``places`` of the output column (None: not wanted).
FieldReader = Callable[[Cursor, np.ndarray, np.ndarray, "Column | None"], None]


def _field_ints(cur: Cursor, rows: np.ndarray, places: np.ndarray, out: Column | None) -> None:
    values = cur.longs(rows)
    cur.good[rows] &= values[rows] == values[rows].astype(np.int32)
    if out:
        out.put_numbers(places[rows], values[rows])


def _field_longs(cur: Cursor, rows: np.ndarray, places: np.ndarray, out: Column | None) -> None:
    values = cur.longs(rows)
    if out:
        out.put_numbers(places[rows], values[rows])


def _field_doubles(cur: Cursor, rows: np.ndarray, places: np.ndarray, out: Column | None) -> None:
    values = cur.doubles(rows)
    if out:
        out.put_numbers(places[rows], values[rows])


def _field_texts(cur: Cursor, rows: np.ndarray, places: np.ndarray, out: Column | None) -> None:
    start, size = cur.texts(rows)
    rows = rows[cur.good[rows]]
    if out:
        out.put_texts(places[rows], start[rows], size[rows])


_COLUMNAR: dict[str, FieldReader] = {
    "null": lambda cur, rows, places, out: None,
    "int": _field_ints,
    "long": _field_longs,
    "double": _field_doubles,
    "string": _field_texts,
}


def _field_reader(schema: Any, names: dict[str, Reader]) -> FieldReader:
    """Reader of one field: by column for common types and unions of them, else value by value."""
    kind = schema.get("type") if isinstance(schema, dict) else schema
    if isinstance(kind, str) and kind in _COLUMNAR:
        return _COLUMNAR[kind]
    if isinstance(schema, list) and all(isinstance(s, str) and s in _COLUMNAR for s in schema):
        branches = [_COLUMNAR[s] for s in schema]

        def read_union(cur: Cursor, rows: np.ndarray, places: np.ndarray, out: Column | None) -> None:
            branch = cur.longs(rows)
            cur.good[rows] &= (branch[rows] >= 0) & (branch[rows] < len(branches))
            rows = rows[cur.good[rows]]
            for i, read in enumerate(branches):
                own = rows[branch[rows] == i]
                if len(own):
                    read(cur, own, places, out)

        return read_union
    reader = compile_schema(schema, names)

    def read_each(cur: Cursor, rows: np.ndarray, places: np.ndarray, out: Column | None) -> None:
        for row in rows[cur.good[rows]].tolist():
            try:
                value, used = reader(cur.data[cur.at[row] : cur.stop[row]].tobytes(), 0)
            except (AvroDecodeError, RecursionError):
                cur.good[row] = False
                continue
            cur.at[row] += used
            if out:
                out.put_one(int(places[row]), value)

    return read_each


# Name of the only field of a schema that isn't a record.
WHOLE = ""


def compile_fields(schema: Any) -> list[tuple[str, FieldReader]]:
    """Name and reader of each field of a writer schema, in writing order."""
    if not (isinstance(schema, dict) and schema.get("type") in ("record", "error")):
        return [(WHOLE, _field_reader(schema, {}))]
    names: dict[str, Reader] = {}
    compile_schema(schema, names)  # registers the record's name, which its fields may refer to
    return [(f["name"], _field_reader(f["type"], names)) for f in schema["fields"]]


def decode_frames(
    schemas: dict[int, list[tuple[str, FieldReader]]], frames: pa.Array, fields: list[tuple[str, str]]
) -> tuple[pa.Array, pa.Array, list[pa.Array]]:
    """Schema ids, reasons and the output ``fields`` of a batch of registry frames.

    The reason is null for a complete decode, else ``null_value``,
    ``short_frame``, ``bad_magic``, ``unknown_schema`` or ``bad_body``,
    checked in that order. The id is null for frames under 5 bytes. A body
    must be used completely.
    """
    n = len(frames)
    frames = frames.cast(pa.large_binary())
    _, offsets, content = frames.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[frames.offset : frames.offset + n + 1] if n else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content is not None and content.size else np.zeros(0, dtype=np.uint8)
    start, stop = bounds[:-1], bounds[1:]
    present = frames.is_valid().to_numpy(zero_copy_only=False)
    framed = np.flatnonzero(present & (stop - start >= 5))
    ids = np.zeros(n, dtype=np.int32)
    ids[framed] = data[start[framed, None] + np.arange(1, 5)].view(">i4")[:, 0]
    reasons = np.where(present, "short_frame", "null_value").astype(object)
    reasons[framed] = "bad_magic"
    columns = [Column(kind, data, n) for _, kind in fields]
    wanted = {name: column for (name, _), column in zip(fields, columns)}

    plain = framed[data[start[framed]] == 0]
    for schema_id in np.unique(ids[plain]).tolist():
        places = plain[ids[plain] == schema_id]
        if schema_id not in schemas:
            reasons[places] = "unknown_schema"
            continue
        cur = Cursor(data, start[places] + 5, stop[places])
        for name, read in schemas[schema_id]:
            read(cur, np.flatnonzero(cur.good), places, wanted.get(name))
        good = cur.good & (cur.at == cur.stop)
        reasons[places] = np.where(good, None, "bad_body")
        for column in columns:
            column.valid[places[~good]] = False
    unframed = np.ones(n, dtype=bool)
    unframed[framed] = False
    return pa.array(ids, mask=unframed), pa.array(reasons, pa.large_string()), [c.array() for c in columns]
