"""Plain-Python statement of the feed's rules, used as a brute-force check.

Each function handles one value at a time and is written for clarity, not
speed.  Tests run the Spark jobs and compare against these.
"""

from __future__ import annotations

import json
import re
import unicodedata
from decimal import Decimal, InvalidOperation

POS_EN = ["good", "great", "happy", "love", "like", "excellent", "positive", "awesome"]
NEG_EN = ["bad", "sad", "hate", "dislike", "terrible", "poor", "negative", "angry"]
POS_ZH = ["支持", "赞", "好", "不错", "开心", "喜爱", "正面"]
NEG_ZH = ["差", "糟糕", "失望", "不满", "愤怒", "反对", "骂"]

INT_RANGE = (-(2 ** 31), 2 ** 31 - 1)
LONG_RANGE = (-(2 ** 63), 2 ** 63 - 1)


class _Obj(dict):
    pass


def _raise(_):
    raise ValueError("non-numeric constant")


_DECODER = json.JSONDecoder(
    object_pairs_hook=lambda pairs: _Obj(pairs),
    parse_float=lambda s: ("F", s),
    parse_int=lambda s: ("I", s),
    parse_constant=_raise,
)


def _no_lone_surrogates(s):
    return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace").replace("�", "?") \
        if any(0xD800 <= ord(c) <= 0xDFFF for c in s) else s


def _integral(x, rng):
    if x is None:
        return 0, True
    if isinstance(x, tuple):
        kind, text = x
        try:
            d = Decimal(text)
        except InvalidOperation:
            return None, False
        v = int(d)  # truncates toward zero
        return (v, True) if rng[0] <= v <= rng[1] else (None, False)
    if isinstance(x, bool) or isinstance(x, (list, dict)):
        return None, False
    if isinstance(x, str):
        if x == "":
            return 0, True
        if re.fullmatch(r"[+-]?[0-9]+", x):
            v = int(x)
            return (v, True) if rng[0] <= v <= rng[1] else (None, False)
        return None, False
    return None, False


def _text(x):
    if x is None:
        return None, True
    if isinstance(x, bool):
        return ("true" if x else "false"), True
    if isinstance(x, tuple):
        return x[1], True
    if isinstance(x, str):
        return _no_lone_surrogates(x), True
    return None, False


def decode(value: bytes | None):
    """(fields dict or None, reason or None) for one payload."""
    if value is None:
        return None, "null_value"
    t = value.decode("utf-8", "replace")
    if t.strip(" \t\r\n") == "":
        return None, "blank"
    s = t.lstrip(" \t\r\n")
    try:
        obj, _ = _DECODER.raw_decode(s)
    except (ValueError, RecursionError):
        return None, "not_json"
    if not isinstance(obj, _Obj):
        return None, "not_object"
    out = {}
    ok = True
    for f, rng in (("rank", INT_RANGE), ("first_crawled", LONG_RANGE)):
        v, good = _integral(obj.get(f), rng)
        out[f] = v
        ok &= good
    for f in ("title", "hot_count", "source"):
        v, good = _text(obj.get(f))
        out[f] = v
        ok &= good
    return (out, None) if ok else (None, "bad_field")


def tokens(title):
    if title is None:
        return []
    return [p for p in re.split(r"[^A-Za-z0-9_]+", title.lower()) if p]


def hits(title):
    toks = tokens(title)
    t = title or ""
    pos = sum(toks.count(w) for w in POS_EN) + sum(1 for w in POS_ZH if w in t)
    neg = sum(toks.count(w) for w in NEG_EN) + sum(1 for w in NEG_ZH if w in t)
    return pos, neg


def score(title):
    p, n = hits(title)
    return (p > n) - (p < n)


def label(title):
    return {1: "POSITIVE", 0: "NEUTRAL", -1: "NEGATIVE"}[score(title)]


def clean_hot_count(text):
    if text is None:
        return 0
    d = re.sub(r"[^0-9]", "", text)
    if not d:
        return 0
    v = int(d)
    return v if v <= LONG_RANGE[1] else 0


def record_id(title, rank):
    s = ("null" if title is None else title) + "#" + str(rank)
    h = 0
    data = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 4294967296
    return format(h, "x")


def event_time(first_crawled, now_ms):
    if first_crawled is not None and first_crawled > 0 and first_crawled * 1000 <= LONG_RANGE[1]:
        return first_crawled * 1000
    return now_ms


def is_ideograph(ch):
    cp = ord(ch)
    name = unicodedata.name(ch, "")
    return (name.startswith("CJK UNIFIED IDEOGRAPH") or name.startswith("CJK COMPATIBILITY IDEOGRAPH")
            or cp in (0x3006, 0x3007) or 0x3021 <= cp <= 0x3029 or 0x3038 <= cp <= 0x303A)
