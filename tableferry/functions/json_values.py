"""Conversion between variants and Python values, preserving numeric types and precision."""

from __future__ import annotations

import json
import math
from decimal import Decimal
from typing import Any

from pyspark.sql.types import VariantVal


class ExactFloat(float):
    """A float that retains its exact decimal representation."""

    text: str


def from_binary(value: bytes, metadata: bytes) -> Any:
    """Decode a variant to a Python value. All numbers other than longs become floats."""
    return _normalize_json_value(VariantVal(value, metadata).toPython())


def to_exact_json(value: Any) -> str:
    """Serialize a value to JSON, preserving the original digits of each ``ExactFloat``."""
    if isinstance(value, dict):
        members = (
            f"{json.dumps(str(key))}:{to_exact_json(item)}"
            for key, item in value.items()
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list | tuple):
        return "[" + ",".join(map(to_exact_json, value)) + "]"
    if isinstance(value, ExactFloat):
        return value.text
    if isinstance(value, float) and math.isinf(value):
        return "1e999" if value > 0 else "-1e999"
    return json.dumps(value, allow_nan=False)


def _normalize_json_value(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _normalize_json_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_normalize_json_value(item) for item in value]
    if isinstance(value, Decimal):
        number = ExactFloat(value)
        number.text = f"{value:f}"
        return number
    return value if isinstance(value, str | int | float | None) else str(value)
