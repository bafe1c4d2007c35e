"""Pure Python reference implementations of the JSON and Avro rules, to verify the Spark code."""

import json
import struct

from hypothesis import strategies as st

KEYS = st.sampled_from(
    ["a", "A", "b", "a.b", "", "x y", "`", "é", "[]", "val", '"', "'"]
)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(st.sampled_from('ab{}[]"\\\n🧭'), max_size=5)
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(KEYS, inner, max_size=4),
)
DOCUMENTS = st.lists(
    st.dictionaries(KEYS, VALUES, max_size=5), min_size=25, max_size=40
)


def parse_strict_object(text):
    """The object that a text holds, or None unless it is strict JSON without repeated keys."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def json_type_name(value):
    """Return the type name of a parsed JSON value."""
    if type(value) is int:
        return "long" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        bool: "boolean",
        float: "double",
        str: "string",
        dict: "struct",
        list: "array",
    }
    return type_names.get(type(value), "null")


def walk_json(value, path=()):
    """Yield ``(path, value)`` for every nested value, where the path holds keys and indexes."""
    children = {dict: dict.items, list: enumerate}.get(type(value), lambda _: ())(value)
    for segment, child in children:
        yield (*path, segment), child
        yield from walk_json(child, (*path, segment))


def avro_long(number):
    """Encode a long in Avro binary format (zigzag varint)."""
    remaining = (number << 1) ^ (number >> 63)
    encoded = b""
    while remaining > 0x7F:
        remaining, encoded = remaining >> 7, encoded + bytes([remaining & 0x7F | 0x80])
    return encoded + bytes([remaining])


def encode_avro_string(text):
    """Encode a string in Avro binary format."""
    return avro_long(len(text.encode())) + text.encode()


def sensor_frame(ticks, channel, gain):
    """Encode a record of a long, a string and a nullable double in Avro binary format."""
    encoded_gain = (
        avro_long(0) if gain is None else avro_long(1) + struct.pack("<d", gain)
    )
    return avro_long(ticks) + encode_avro_string(channel) + encoded_gain
