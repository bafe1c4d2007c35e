"""Decoder for individual Avro binary-encoded values in message payloads.

Spark's ``from_avro`` requires an optional jar and silently turns invalid UTF-8 into replacement
characters, so this module decodes the values itself, one Arrow batch at a time.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from io import BytesIO
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

Reader = Callable[[BytesIO], Any]


def decode_avro(datum: Column, avro_schema: str) -> Column:
    """Decode a headerless datum using an Avro schema given as JSON. Malformed data yields null.

    Trailing bytes are ignored. Only unions of null and one other type are supported, and logical
    types are read as their underlying types.
    """
    data_type, reader = _build_reader(json.loads(avro_schema))
    arrow_type = to_arrow_type(data_type)

    def decode(data: bytes | None) -> Any:
        try:
            return None if data is None else reader(BytesIO(data))
        except ValueError:
            return None

    def decode_batch(data: pa.Array) -> pa.Array:
        return pa.array(map(decode, data.to_pylist()), arrow_type)

    return arrow_udf(decode_batch, data_type)(datum)


def _read_bytes(data: BytesIO, size: int) -> bytes:
    chunk = data.read(max(size, 0))
    if len(chunk) != size:
        raise ValueError("a length is negative or passes the end")
    return chunk


def _read_long(data: BytesIO, bits: int = 64) -> int:
    zigzag = 0
    for shift in range(0, bits, 7):
        (byte,) = _read_bytes(data, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80 and zigzag >> bits == 0:
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise ValueError("a number is overlong")


def _read_string(data: BytesIO) -> str:
    return _read_bytes(data, _read_long(data)).decode()


def _get_by_index(options: list[Any], index: int) -> Any:
    if not 0 <= index < len(options):
        raise ValueError("no such branch or symbol")
    return options[index]


def _items(data: BytesIO, reader: Reader) -> Iterator[Any]:
    """Yield array or map items. A negative block count is followed by the block size in bytes."""
    while count := _read_long(data):
        if count < 0:
            _read_long(data)
        yield from (reader(data) for _ in range(abs(count)))


_PRIMITIVES: dict[str, tuple[DataType, Reader]] = {
    "boolean": (
        BooleanType(),
        lambda data: _get_by_index([False, True], _read_bytes(data, 1)[0]),
    ),
    "int": (IntegerType(), lambda data: _read_long(data, 32)),
    "long": (LongType(), _read_long),
    "float": (FloatType(), lambda data: struct.unpack("<f", _read_bytes(data, 4))[0]),
    "double": (DoubleType(), lambda data: struct.unpack("<d", _read_bytes(data, 8))[0]),
    "bytes": (BinaryType(), lambda data: _read_bytes(data, _read_long(data))),
    "string": (StringType(), _read_string),
}


def _build_reader(schema: Any) -> tuple[DataType, Reader]:
    """Return the Spark type for an Avro schema and a reader that decodes one value."""
    match schema:
        case str(name) | {"type": str(name)} if name in _PRIMITIVES:
            return _PRIMITIVES[name]
        case ["null", non_null_schema] | [non_null_schema, "null"]:
            data_type, reader = _build_reader(non_null_schema)
            return data_type, lambda d: (
                None if _get_by_index(schema, _read_long(d)) == "null" else reader(d)
            )
        case {"type": "record", "fields": [_, *_] as fields}:
            field_specs = [
                (field["name"], *_build_reader(field["type"])) for field in fields
            ]
            record_type = StructType(
                [StructField(name, data_type) for name, data_type, _ in field_specs]
            )
            return record_type, lambda data: {
                name: reader(data) for name, _, reader in field_specs
            }
        case {"type": "array", "items": item_schema}:
            data_type, reader = _build_reader(item_schema)
            return ArrayType(data_type), lambda data: list(_items(data, reader))
        case {"type": "map", "values": value_schema}:
            data_type, reader = _build_reader(value_schema)
            map_type = MapType(StringType(), data_type)
            return map_type, lambda data: dict(
                _items(data, lambda d: (_read_string(d), reader(d)))
            )
        case {"type": "enum", "symbols": symbols}:
            return StringType(), lambda data: _get_by_index(symbols, _read_long(data))
        case {"type": "fixed", "size": size}:
            return BinaryType(), lambda data: _read_bytes(data, size)
    raise ValueError(f"unsupported Avro schema: {schema!r}")
