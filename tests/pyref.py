"""Plain-Python statements of lookup acceptance, used as an independent reference."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from airtraffic.model import PAYLOAD_COLUMNS


def _fits(v, t) -> bool:
    if v is None or isinstance(t, T.StringType):
        return True
    if isinstance(t, T.IntegerType):
        return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
    if isinstance(t, T.BooleanType):
        return isinstance(v, bool)
    if isinstance(t, T.ArrayType):
        return isinstance(v, list) and all(_fits(x, t.elementType) for x in v)
    if isinstance(t, T.StructType):
        return isinstance(v, dict) and all(_fits(v.get(f.name), f.dataType) for f in t.fields)
    raise TypeError(t)


def reason(error, payload):
    """Why a lookup is rejected (None when accepted), first reason that applies."""
    if error is not None or payload is None:
        return "lookup_error"
    try:
        obj = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    for name, t in PAYLOAD_COLUMNS:
        v = obj
        for k in name.split("_"):
            v = v.get(k) if isinstance(v, dict) else None
        if not _fits(v, t):
            return "type_mismatch"
    return None


def record(payload):
    return json.loads(payload)
