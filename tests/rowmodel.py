"""Row-by-row models of the jobs, written as plain loops over sorted rows.

They follow the definitions directly (one reading at a time, in arrival
order) and serve as brute-force expectations for the Spark operators on
small inputs.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

WHOLE = re.compile(r"[+-]?[0-9]+")
NUMERAL = re.compile(r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def classify(line):
    """(reason, id, timestamp, temperature) of one message."""
    if line is None:
        return "null_line", None, None, None
    fields = line.split(",")
    if len(fields) < 3:
        return "too_few_fields", None, None, None
    ident, ts, temp = (f.strip(" \t") for f in fields[:3])
    if not WHOLE.fullmatch(ts) or not 0 <= int(ts) <= 9_999_999_999:
        return "bad_timestamp", None, None, None
    if not NUMERAL.fullmatch(temp):
        return "bad_temperature", None, None, None
    return None, ident, int(ts), float(temp)


def readings(feed):
    """Valid readings as dicts, in seq order (copies adjacent)."""
    out = []
    for seq, arrived, line in sorted(feed, key=lambda r: r[0]):
        reason, ident, ts, temp = classify(line)
        if reason is None:
            out.append(dict(seq=seq, arrived_at=arrived, id=ident, timestamp=ts, temperature=temp))
    return out


def jvm_text(x: float) -> str:
    """Double.toString: plain decimal in [1e-3, 1e7), else d.dddE<n>."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    a = abs(x)
    if a == 0:
        return sign + "0.0"
    if 1e-3 <= a < 1e7:
        s = repr(a)
        if "e" in s:
            s = f"{a:f}".rstrip("0")
        return sign + (s if "." in s else s + ".0")
    mantissa, _, exp = repr(a).partition("e")
    whole, _, frac = mantissa.partition(".")
    shift = int(exp or 0)
    if whole.strip("0"):
        exponent = len(whole.lstrip("0")) - 1 + shift
    else:
        exponent = -(len(frac) - len(frac.lstrip("0")) + 1) + shift
    digits = (whole + frac).lstrip("0").rstrip("0") or "0"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def gt(a, b):
    return not (math.isnan(a) or math.isnan(b)) and a > b


def lt(a, b):
    return not (math.isnan(a) or math.isnan(b)) and a < b


def le(a, b):
    return not (math.isnan(a) or math.isnan(b)) and a <= b


def colder(a, b):
    """True when reading a ranks before b: less temperature (NaN last), then seq."""
    ka = (math.isnan(a["temperature"]), a["temperature"] if not math.isnan(a["temperature"]) else 0, a["seq"])
    kb = (math.isnan(b["temperature"]), b["temperature"] if not math.isnan(b["temperature"]) else 0, b["seq"])
    return ka < kb


def tokens(line, pattern):
    parts = re.split(pattern, line, flags=re.ASCII)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# ----------------------------------------------------------------- jobs

def bad_lines(feed):
    out = []
    for seq, arrived, line in feed:
        reason = classify(line)[0]
        if reason is not None:
            out.append((seq, arrived, line, reason))
    return out


def jump_alerts(rs, threshold=10.0, inclusive=False, initial=None):
    prev = {}
    out = []
    for r in rs:
        p = prev.get(r["id"], initial)
        t = r["temperature"]
        if p is not None:
            d = abs(t - p)
            if not math.isnan(d) and (d >= threshold if inclusive else d > threshold):
                out.append((r["seq"], r["id"], p, t))
        prev[r["id"]] = t
    return out


def rolling(rs):
    """(id, n, seq, reduce_ts, reduce_temp, first_ts, running_max) per reading."""
    n = Counter()
    first = {}
    best = {}
    out = []
    for r in rs:
        k = r["id"]
        n[k] += 1
        first.setdefault(k, r["timestamp"])
        t = r["temperature"]
        m = best.get(k)
        if m is None or math.isnan(t) or (not math.isnan(m) and t > m):
            m = t
        best[k] = m
        if n[k] == 1:
            red = (r["timestamp"], t)
        else:
            red = (first[k] + n[k] - 1, t + 10)
        out.append((k, n[k], r["seq"], red[0], red[1], first[k], m))
    return out


def watermarks(rs, marker=None, delay=1, size=15, lateness=10):
    """(seq, copy, id, timestamp, watermark, status) per reading."""
    seen = None
    copies = Counter()
    out = []
    for r in rs:
        copies[r["seq"]] += 1
        wm = None if seen is None else seen - (0 if marker else delay)
        end = (r["timestamp"] // size) * size + size
        if wm is None or wm < end:
            status = "on_time"
        elif wm < end + lateness:
            status = "late"
        else:
            status = "too_late"
        out.append((r["seq"], copies[r["seq"]], r["id"], r["timestamp"], wm, status))
        if marker is None or r["id"] == marker:
            seen = r["timestamp"] if seen is None else max(seen, r["timestamp"])
    return out


def event_window_firings(rs, delay=1, size=15, lateness=10):
    """Simulate the windowed job row by row, firing as the watermark moves."""
    import heapq

    seen = None
    windows = {}      # (id, start) -> dict(rows=[...], fired=count, done=bool)
    pending = []      # heap of (end, id, start) for windows not yet fired
    out = []

    def fire(key):
        w = windows[key]
        best = None
        for r in w["rows"]:
            if best is None or colder(r, best):
                best = r
        w["fired"] += 1
        out.append((key[0], key[1], key[1] + size, w["fired"], best["timestamp"],
                     best["temperature"], best["seq"]))

    for r in rs:
        wm = None if seen is None else seen - delay
        start = (r["timestamp"] // size) * size
        end = start + size
        key = (r["id"], start)
        if wm is None or wm < end:
            if key not in windows:
                windows[key] = dict(rows=[], fired=0, done=False)
                heapq.heappush(pending, (end, key[0], start))
            windows[key]["rows"].append(r)
        elif wm < end + lateness:
            w = windows.setdefault(key, dict(rows=[], fired=0, done=True))
            w["rows"].append(r)
            w["done"] = True
            fire(key)
        seen = r["timestamp"] if seen is None else max(seen, r["timestamp"])
        new_wm = seen - delay
        while pending and pending[0][0] <= new_wm:
            _end, ident, st = heapq.heappop(pending)
            if not windows[(ident, st)]["done"]:
                windows[(ident, st)]["done"] = True
                fire((ident, st))
    for k, w in windows.items():
        if not w["done"]:
            w["done"] = True
            fire(k)
    return out


def rising_alerts(rs, delay_us=10_000_000, initial=0.0):
    prev = {}
    armed = {}
    out = []
    for r in rs:
        k = r["id"]
        c = r["clock"]
        if armed.get(k) is not None and c >= armed[k]:
            out.append((k, armed[k]))
            armed[k] = None
        p = prev.get(k, initial)
        v = r["temperature"]
        if gt(v, p):
            if armed.get(k) is None:
                armed[k] = c + delay_us
        elif le(v, p):
            armed[k] = None
        prev[k] = v
    for k, d in armed.items():
        if d is not None:
            out.append((k, d))
    return out


def count_windows(rs, n=2):
    groups = defaultdict(list)
    out = []
    for r in rs:
        groups[r["id"]].append(r)
        g = groups[r["id"]]
        if len(g) % n == 0:
            members = g[-n:]
            best = members[0]
            for m in members[1:]:
                key_m = (math.isnan(m["temperature"]), m["temperature"])
                key_b = (math.isnan(best["temperature"]), best["temperature"])
                if key_m < key_b:
                    best = m
            out.append((r["id"], len(g) // n - 1, best["seq"], best["timestamp"], best["temperature"]))
    return out


def word_counts(lines, pattern=r"\W+", keep_empty=True):
    c = Counter()
    for line in lines:
        for t in tokens(line, pattern):
            if keep_empty or t != "":
                c[t] += 1
    return c
