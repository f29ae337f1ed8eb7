"""Straightforward per-line Python versions of the parsing rules.

They are deliberately written the simple way (loops, dicts, the standard
library) so the Spark expressions can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote_plus

SEP = "^A"
_STRAY = re.compile(r"%(?![0-9A-Fa-f]{2})")
_TIME = re.compile(r"^[0-9]+(\.[0-9]+)?$")
_OCT = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IP = re.compile(rf"^{_OCT}\.{_OCT}\.{_OCT}\.{_OCT}$")
LOCAL = dt.timezone(dt.timedelta(hours=8))


def _strip(text: str) -> str:
    return text.strip(" \t\n\r\x0b\x0c")


def decode(value: str) -> str:
    return unquote_plus(_STRAY.sub("%25", value), encoding="utf-8", errors="replace")


def time_ms(text: str):
    text = _strip(text)
    if not _TIME.match(text):
        return None
    whole, _, frac = text.partition(".")
    return int(whole) * 1000 + int((frac + "000")[:3])


def parse_lenient(line: str) -> dict:
    fields = line.split(SEP)
    if _strip(line) == "" or len(fields) < 3:
        return {"ip": None, "ts_ms": None, "path": None, "params": None, "parse_error": "format"}
    ip = _strip(fields[0]) or None
    ts = time_ms(fields[1])
    request = fields[2]
    path, q, query = request.partition("?")
    params = {}
    if q:
        for piece in query.split("&"):
            if "=" not in piece:
                continue
            k, _, v = piece.partition("=")
            if k == "":
                continue
            v = decode(v)
            params[k] = None if v == "null" else v
    return {"ip": ip, "ts_ms": ts, "path": path, "params": params,
            "parse_error": None if ts is not None else "time"}


def parse_strict(line: str) -> dict:
    text = line
    while text.endswith(SEP):
        text = text[: -len(SEP)]
    fields = text.split(SEP) if text != "" else []
    if len(fields) != 3:
        return {"ip": None, "ts_ms": None, "path": None, "params": None, "parse_error": "format"}
    ts = time_ms(fields[1])
    path, q, query = fields[2].partition("?")
    params = {}
    if q:
        for piece in query.split("&"):
            if "=" not in piece:
                continue
            k, _, raw = piece.partition("=")
            if k == "" or _STRAY.search(raw):
                continue
            v = unquote_plus(raw, encoding="utf-8", errors="replace")
            if _strip(v) == "":
                continue
            params[k] = v
    ip = params.get("ip") or (_strip(fields[0]) or None)
    return {"ip": ip, "ts_ms": ts, "path": path, "params": params,
            "parse_error": None if ts is not None else "time"}


def ip_number(ip):
    if ip is None:
        return None
    m = _IP.match(ip)
    if not m or m.group(1) == "0":
        return None
    a, b, c, d = (int(x) for x in ip.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def local_day(ts_ms: int) -> dt.date:
    return dt.datetime.fromtimestamp(ts_ms / 1000, LOCAL).date()


def field_count(line: str) -> int:
    text = line
    while text.endswith(SEP):
        text = text[: -len(SEP)]
    return 0 if text == "" else len(text.split(SEP))
