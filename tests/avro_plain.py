"""Avro binary encoding of single datums, one value at a time: the plain
version that the column converter of :mod:`keyflow.sources.avro_columns` is
compared with. It follows the Avro specification and covers all its types.
"""

from __future__ import annotations

import json
import struct

PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


class AvroDecodeError(ValueError):
    pass


def parse_schema(text: str):
    """Parse schema JSON, inlining references to named types."""
    named: dict[str, object] = {}

    def walk(s, ns=None):
        if isinstance(s, str):
            if s in PRIMITIVES:
                return s
            full = s if "." in s or ns is None else f"{ns}.{s}"
            return named.get(full) or named[s]
        if isinstance(s, list):
            return [walk(b, ns) for b in s]
        t = s["type"]
        if t in ("record", "error"):
            space = s.get("namespace", ns)
            out = dict(s)
            full = s["name"] if "." in s["name"] or space is None else f"{space}.{s['name']}"
            named[full] = out
            named[s["name"]] = out
            out["fields"] = [dict(f, type=walk(f["type"], space)) for f in s["fields"]]
            return out
        if t in ("enum", "fixed"):
            named[s["name"]] = s
            return s
        if t == "array":
            return dict(s, items=walk(s["items"], ns))
        if t == "map":
            return dict(s, values=walk(s["values"], ns))
        return walk(t, ns)

    return walk(json.loads(text))


def _type_name(s) -> str:
    if isinstance(s, str):
        return s
    if isinstance(s, list):
        return "union"
    return s["type"]


# Decoding ----------------------------------------------------------------


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        if pos >= len(buf):
            raise AvroDecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint too long")
    return (result >> 1) ^ -(result & 1), pos


def _take(buf: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if n < 0 or pos + n > len(buf):
        raise AvroDecodeError("truncated value")
    return buf[pos : pos + n], pos + n


def read_datum(schema, buf: bytes, pos: int = 0):
    """Decode one datum at ``pos``; returns (value, next position)."""
    t = _type_name(schema)
    if t == "null":
        return None, pos
    if t == "boolean":
        raw, pos = _take(buf, pos, 1)
        if raw[0] > 1:
            raise AvroDecodeError("bad boolean")
        return raw[0] == 1, pos
    if t in ("int", "long"):
        v, pos = _read_long(buf, pos)
        if t == "int" and not -(2**31) <= v < 2**31:
            raise AvroDecodeError("int out of range")
        return v, pos
    if t == "float":
        raw, pos = _take(buf, pos, 4)
        return struct.unpack("<f", raw)[0], pos
    if t == "double":
        raw, pos = _take(buf, pos, 8)
        return struct.unpack("<d", raw)[0], pos
    if t in ("bytes", "string"):
        n, pos = _read_long(buf, pos)
        raw, pos = _take(buf, pos, n)
        if t == "bytes":
            return raw, pos
        try:
            return raw.decode("utf-8"), pos
        except UnicodeDecodeError as e:
            raise AvroDecodeError("bad utf-8") from e
    if t == "union":
        i, pos = _read_long(buf, pos)
        if not 0 <= i < len(schema):
            raise AvroDecodeError("bad union branch")
        return read_datum(schema[i], buf, pos)
    if t in ("record", "error"):
        out = {}
        for f in schema["fields"]:
            out[f["name"]], pos = read_datum(f["type"], buf, pos)
        return out, pos
    if t == "enum":
        i, pos = _read_long(buf, pos)
        if not 0 <= i < len(schema["symbols"]):
            raise AvroDecodeError("bad enum index")
        return schema["symbols"][i], pos
    if t == "fixed":
        return _take(buf, pos, schema["size"])
    if t in ("array", "map"):
        items: list | dict = [] if t == "array" else {}
        while True:
            n, pos = _read_long(buf, pos)
            if n == 0:
                return items, pos
            if n < 0:
                n = -n
                _, pos = _read_long(buf, pos)
            for _ in range(n):
                if t == "array":
                    v, pos = read_datum(schema["items"], buf, pos)
                    items.append(v)
                else:
                    k, pos = read_datum("string", buf, pos)
                    items[k], pos = read_datum(schema["values"], buf, pos)
    raise AvroDecodeError(f"unsupported type {t}")


def decode_body(schema, body: bytes):
    """Decode a whole body; it must be consumed exactly."""
    value, pos = read_datum(schema, body, 0)
    if pos != len(body):
        raise AvroDecodeError("trailing bytes")
    return value


# Encoding ----------------------------------------------------------------


def _write_long(n: int, out: bytearray) -> None:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _matches(schema, value) -> bool:
    t = _type_name(schema)
    if value is None:
        return t == "null"
    return {
        "boolean": isinstance(value, bool),
        "int": isinstance(value, int) and not isinstance(value, bool),
        "long": isinstance(value, int) and not isinstance(value, bool),
        "float": isinstance(value, (int, float)) and not isinstance(value, bool),
        "double": isinstance(value, (int, float)) and not isinstance(value, bool),
        "string": isinstance(value, str),
        "bytes": isinstance(value, (bytes, bytearray)),
        "fixed": isinstance(value, (bytes, bytearray)),
        "enum": isinstance(value, str),
        "record": isinstance(value, dict),
        "map": isinstance(value, dict),
        "array": isinstance(value, (list, tuple)),
    }.get(t, False)


def write_datum(schema, value, out: bytearray) -> None:
    t = _type_name(schema)
    if t == "null":
        if value is not None:
            raise ValueError("null expected")
    elif t == "boolean":
        out.append(1 if value else 0)
    elif t in ("int", "long"):
        _write_long(int(value), out)
    elif t == "float":
        out += struct.pack("<f", value)
    elif t == "double":
        out += struct.pack("<d", value)
    elif t in ("bytes", "string"):
        raw = value.encode("utf-8") if t == "string" else bytes(value)
        _write_long(len(raw), out)
        out += raw
    elif t == "union":
        for i, branch in enumerate(schema):
            if _matches(branch, value):
                _write_long(i, out)
                write_datum(branch, value, out)
                return
        raise ValueError("no union branch matches")
    elif t in ("record", "error"):
        for f in schema["fields"]:
            write_datum(f["type"], value.get(f["name"]), out)
    elif t == "enum":
        _write_long(schema["symbols"].index(value), out)
    elif t == "fixed":
        out += bytes(value)
    elif t == "array":
        if value:
            _write_long(len(value), out)
            for v in value:
                write_datum(schema["items"], v, out)
        _write_long(0, out)
    elif t == "map":
        if value:
            _write_long(len(value), out)
            for k, v in value.items():
                write_datum("string", k, out)
                write_datum(schema["values"], v, out)
        _write_long(0, out)
    else:
        raise ValueError(f"unsupported type {t}")


def encode_body(schema, value) -> bytes:
    out = bytearray()
    write_datum(schema, value, out)
    return bytes(out)


# Resolution --------------------------------------------------------------


_MISSING = object()


def resolve_record(writer, reader, record: dict) -> dict:
    """A writer's record as the reader sees it: fields matched by name,
    unknown fields dropped, missing ones taken from the reader's defaults."""
    writer_names = {f["name"] for f in writer["fields"]}
    out = {}
    for f in reader["fields"]:
        if f["name"] in writer_names:
            out[f["name"]] = record[f["name"]]
        else:
            default = f.get("default", _MISSING)
            if default is _MISSING:
                raise AvroDecodeError(f"no default for {f['name']}")
            out[f["name"]] = default
    return out
