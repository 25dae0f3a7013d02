"""Plain-Python statements of the rules the jobs implement, used as test oracles.

They run row by row on small tables collected in the test, which is the
point: they are slow, obvious and independent of Spark.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import Decimal, InvalidOperation


class NotJson(ValueError):
    pass


def _no_constants(name):
    raise NotJson(name)


def strict_loads(text):
    """The JSON value of text when it is exactly one RFC 8259 value, else raise NotJson."""
    if text is None:
        raise NotJson("null text")
    try:
        return json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError) as e:
        raise NotJson(str(e)) from e


def kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def classify(text, field="type"):
    """(key, reason) of a frame under the acceptance rule."""
    try:
        v = strict_loads(text)
    except NotJson:
        return None, "malformed_json"
    if not isinstance(v, dict):
        return None, "not_object"
    if field not in v:
        return None, "missing_key"
    if not isinstance(v[field], str):
        return None, "invalid_key"
    return v[field], None


def parsed(text):
    try:
        v = strict_loads(text)
    except NotJson:
        return None
    return v


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)$")


def iso_time(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        return datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


DEC = re.compile(r"^-?[0-9]+(\.[0-9]{1,8})?$")


def dec8(v):
    """Decimal of a plain decimal string with at most 8 decimals fitting DECIMAL(24,8), else None."""
    if not isinstance(v, str) or not DEC.match(v):
        return None
    try:
        d = Decimal(v)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 16:
        return None
    return d.quantize(Decimal("0.00000001"))


def micros(ts: datetime) -> int:
    """Microseconds since the epoch of a naive UTC datetime."""
    d = ts - datetime(1970, 1, 1)
    return d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds
