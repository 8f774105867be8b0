"""Plain-Python statements of the reading rules, used as brute-force checks.

They follow the rules literally, one row at a time, so a Spark result can be
compared with them on every row of a table.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np

FIELDS = ("id", "timestamp", "value", "property", "plug_id", "household_id", "house_id")
WS = " \t\n\x0b\x0c\r"
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL_RE = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
BITS = {"id": 64, "timestamp": 64, "property": 32, "plug_id": 32, "household_id": 32, "house_id": 32}


def type_int(text, bits):
    if text is None:
        return None
    t = text.strip(WS)
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    if not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return None
    return v


def type_float(text):
    if text is None:
        return None
    t = text.strip(WS)
    if DEC_RE.fullmatch(t) or SPECIAL_RE.fullmatch(t):
        with np.errstate(over="ignore"):
            return float(np.float32(float(t)))
    return None


def type_reading(texts):
    """(typed tuple, None) for a valid reading, else (None, first bad field name)."""
    typed = []
    for name, text in zip(FIELDS, texts):
        v = type_float(text) if name == "value" else type_int(text, BITS[name])
        if v is None:
            return None, name
        typed.append(v)
    return tuple(typed), None


def decode_value(value):
    """Topic record bytes -> list of text elements (numbers keep their JSON text), or None."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        parsed = json.loads(text, parse_int=str, parse_float=str, parse_constant=str)
    except ValueError:
        return None
    if not isinstance(parsed, list):
        return None
    out = []
    for e in parsed:
        if e is None or isinstance(e, str):
            out.append(e)
        elif isinstance(e, bool):
            out.append("true" if e else "false")
        else:
            out.append(json.dumps(e, separators=(",", ":")))
    return out


def first_seven(fields):
    return [fields[i] if i < len(fields) else None for i in range(7)]


def plug_averages(readings):
    """readings: iterable of typed tuples -> {plug key: (work mean, load mean)}."""
    acc = {}
    for r in readings:
        key = (r[6], r[5], r[4])
        s = acc.setdefault(key, [0.0, 0, 0.0, 0])
        if r[3] == 0:
            s[0] += r[2]
            s[1] += 1
        elif r[3] == 1:
            s[2] += r[2]
            s[3] += 1
    return {k: (s[0] / s[1] if s[1] else None, s[2] / s[3] if s[3] else None) for k, s in acc.items()}


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
