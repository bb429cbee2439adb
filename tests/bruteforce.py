"""Plain-Python decoding of message tables, written from the rules, for checking Spark."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

import pyarrow.parquet as pq

LENIENT = re.compile(r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)")
DATE = re.compile(r"^([0-9]+)-([0-9]+)-([0-9]+)")
EPOCH = dt.datetime(1970, 1, 1)


def records(tables_dir, name):
    seen = {}
    for r in pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist():
        seen.setdefault(r["msg_offset"], r)
    return list(seen.values())


_FIRST = dt.date(1, 1, 1).toordinal()
_LAST = dt.date(9999, 12, 31).toordinal()


def _rolled_ordinal(y, mo, d):
    """Proleptic ordinal of y-01-01 + (mo - 1) months + (d - 1) days (year 0 allowed)."""
    yy, mm = divmod(y * 12 + (mo - 1), 12)
    if yy == 0:
        start = dt.date(1, mm + 1, 1).toordinal() - 366  # year 0 is a leap year
    elif 1 <= yy <= 9999:
        start = dt.date(yy, mm + 1, 1).toordinal()
    else:
        return None
    return start + d - 1


def _rolled(y, mo, d):
    o = _rolled_ordinal(y, mo, d)
    return dt.date.fromordinal(o) if o is not None and _FIRST <= o <= _LAST else None


def lenient(text):
    if not isinstance(text, str):
        return None
    m = LENIENT.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) for x in m.groups())
    o = _rolled_ordinal(y, mo, d)
    if o is None:
        return None
    secs = (o - _FIRST) * 86400 + h * 3600 + mi * 60 + s
    if not 0 <= secs <= (_LAST - _FIRST + 1) * 86400 - 1:
        return None
    return dt.datetime(1, 1, 1) + dt.timedelta(seconds=secs)


def lenient_date(text):
    m = DATE.match(text)
    if not m:
        return None
    y, mo, d = (int(x) for x in m.groups())
    try:
        return _rolled(y, mo, d)
    except OverflowError:
        return None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return None  # other JSON values never parse as times


def norm_ts(v):
    t = _as_text(v)
    if t is None:
        return None
    if "-" in t:
        return lenient(t)
    if t and t.isascii() and t.isdigit():
        secs = int(t) // 1000
        try:
            ts = EPOCH + dt.timedelta(seconds=secs)
        except OverflowError:
            return None
        return ts if 1 <= ts.year <= 9999 else None
    return None


def norm_date(v):
    t = _as_text(v)
    if t is None:
        return None
    if "-" in t:
        return lenient_date(t)
    if t and t.isascii() and t.isdigit():
        try:
            return (EPOCH + dt.timedelta(seconds=int(t) // 1000)).date()
        except OverflowError:
            return None
    return None


def load_object(value):
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def search_verdict(value):
    """(reason or None, query, time)."""
    obj = load_object(value)
    if obj is None:
        return "malformed", None, None
    t = obj.get("time")
    if t is None or t == "":
        return "missing_time", None, None
    if not isinstance(t, str) or lenient(t) is None:
        return "bad_time", None, None
    q = obj.get("query")
    return None, q, lenient(t)


def fold(text):
    return unicodedata.normalize("NFKC", text).lower()


def tokens(query, words, longest):
    out = []
    q = fold(query)
    for m in re.finditer(r"([一-鿿]+)|([a-z0-9]+)", q):
        if m.group(2):
            out.append((m.start(), m.group(2)))
            continue
        run = m.group(1)
        for i in range(len(run)):
            for n in range(2, min(longest, len(run) - i) + 1):
                piece = run[i:i + n]
                if piece in words:
                    out.append((m.start() + i, piece))
    return out


def dictionary(tables_dir):
    words = {fold(r["word"]).strip() for r in pq.read_table(f"{tables_dir}/search_dictionary.parquet").to_pylist()}
    words = {w for w in words if len(w) >= 2}
    return words, max((len(w) for w in words), default=0)


INT_KEYS = {"codeLevel1", "codeLevel2", "frequency"}
TOKEN_KEYS = ["cleandText", "codeLevel1", "codeLevel2", "elementId", "frequency", "infoId", "text", "type"]


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def article_tokens(v):
    if isinstance(v, str):
        try:
            v = json.loads(v)
        except ValueError:
            return []
    if not isinstance(v, list):
        return []
    out = []
    for e in v:
        if not isinstance(e, dict):
            break
        out.append(tuple(
            (e.get(k) if _is_int(e.get(k)) and -2**31 <= e.get(k) < 2**31 else None) if k in INT_KEYS
            else (e.get(k) if isinstance(e.get(k), str) or e.get(k) is None else json.dumps(e.get(k), separators=(",", ":")))
            for k in TOKEN_KEYS
        ))
    return out


def _length(v):
    """(value, bad)."""
    if v is None:
        return None, False
    if _is_int(v):
        return (v, False) if -2**31 <= v < 2**31 else (None, True)
    if isinstance(v, str) and v.isascii() and v.isdigit():
        n = int(v)
        return (n, False) if n < 2**31 else (None, True)
    return None, True


def article_verdict(value):
    """(reason or None, pubdate, pubday, lengths, sourcetype, tokens)."""
    obj = load_object(value)
    if obj is None:
        return ("malformed",)
    lengths = [_length(obj.get(k)) for k in ("contentLength", "contentTranslatedLength")]
    if any(bad for _, bad in lengths):
        return ("bad_length",)
    pub = norm_ts(obj.get("pubDate"))
    if pub is None:
        return ("bad_pubdate",)
    st = obj.get("sourceType")
    st = st if isinstance(st, str) or st is None else json.dumps(st)
    if st is None or st == "":
        return ("bad_sourcetype",)
    return (None, pub, norm_date(obj.get("pubDay")), tuple(v for v, _ in lengths), st,
            article_tokens(obj.get("tokens")), norm_ts(obj.get("updateTime")), norm_ts(obj.get("uptime")))
