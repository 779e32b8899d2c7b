"""A plain-Python statement of the strict message decoding rules, used as a
brute-force check of the Spark expressions on every captured record."""

from __future__ import annotations

import json
import re
from decimal import Decimal

KNOWN = {"id", "type", "message", "rawDatetime", "process_id", "client_id", "processedDatetime"}
INT_MIN, INT_MAX = -(1 << 63), (1 << 63) - 1
_DIGITS = re.compile(r"^[+-]?[0-9]+\Z")


class _Object(list):
    """Key/value pairs of a JSON object, in order."""


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_float=Decimal,
                            parse_constant=_reject_constant)
_BAD = object()


def _integer(v):
    if v is None:
        return 0
    if isinstance(v, bool) or isinstance(v, (list, _Object)):
        return _BAD
    if isinstance(v, (int, Decimal)):
        n = int(v)
    elif isinstance(v, str):
        if v == "":
            return 0
        if not _DIGITS.match(v):
            return _BAD
        n = int(v)
    else:
        return _BAD
    return n if INT_MIN <= n <= INT_MAX else _BAD


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return _BAD  # objects and arrays (decimals are not used in text fields)


def decode(value):
    """(outcome, reason, id, type, message, rawDatetime, processId, clientId)."""
    def rejected(reason):
        return ("rejected", reason) + (None,) * 6
    if value is None:
        return rejected("not_object")
    if value.startswith("﻿"):
        return rejected("syntax")
    text = value.lstrip(" \t\r\n")
    if text.strip(" \t\r\n") == "":
        return rejected("not_object")
    try:
        obj, _ = _DECODER.raw_decode(text)
    except ValueError:
        return rejected("syntax")
    if not isinstance(obj, _Object):
        return rejected("not_object")
    if any(k not in KNOWN for k, _ in obj):
        return rejected("unknown_key")
    fields = dict(obj)
    out = []
    for key, conv in (("id", _integer), ("type", _text), ("message", _text),
                      ("rawDatetime", _text), ("process_id", _integer), ("client_id", _integer)):
        out.append(conv(fields[key]) if key in fields else None)
    if any(v is _BAD for v in out) or fields.get("processedDatetime") is not None:
        return rejected("bad_value")
    if all(v is None for v in out):
        return ("empty", None) + (None,) * 6
    if out[0] is None:
        return rejected("null_id")
    return ("kept", None, *out)


_EVENT = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{1,6})\Z")


def payload_event_time(value):
    """Event time from the payload's rawDatetime string, or None."""
    import datetime as dt
    if value is None or value.startswith("﻿"):
        return None
    try:
        obj, _ = _DECODER.raw_decode(value.lstrip(" \t\r\n"))
    except ValueError:
        return None
    if not isinstance(obj, _Object):
        return None
    raw = dict(obj).get("rawDatetime")
    if not isinstance(raw, str):
        return None
    m = _EVENT.match(raw)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(frac.ljust(6, "0")))
    except ValueError:
        return None
