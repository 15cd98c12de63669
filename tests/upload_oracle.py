"""A plain-Python, file-by-file version of the upload rules, used to test
the distributed jobs on small tables."""

from __future__ import annotations

import csv
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

PLAN = ["FORECAST", "YEAR", "PRODUCT", "METRIC", "JAN", "FEB", "MAR", "APR", "MAY", "JUN",
        "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
MONTHS = PLAN[4:]
WHOLE = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def strip(s):
    return None if s is None else s.strip(_WS)


def cell(s):
    s = strip(s)
    return None if s in ("", "N/A") else s


def year(s):
    s = cell(s)
    if s is None or not WHOLE.match(s):
        return None
    v = int(s.split(".")[0])
    return v if -2**31 <= v < 2**31 else None


def month(s):
    s = cell(s)
    if s is None:
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.0001"))


def parse_files(path: str):
    """Per upload: dict(file_name, uploaded_at, header, rows=[(line_no, fields)], parse_error)."""
    t = pq.read_table(path).to_pylist()
    files = {}
    for r in t:
        files.setdefault(r["upload_id"], []).append(r)
    out = {}
    for uid, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        kept = []
        for i, r in enumerate(lines):
            text = r["line"].rstrip("\r")
            if i == 0 and text.startswith("﻿"):
                text = text[1:]
            if text.startswith("﻿"):
                text = text[1:]
            if text == "":
                continue
            kept.append((r["line_no"], next(csv.reader([text]), [""])))
        header = [strip(h).upper() for h in kept[0][1]] if kept else None
        data = kept[1:]
        bad = [ln for ln, f in data if header is None or len(f) != len(header)]
        out[uid] = dict(file_name=lines[0]["file_name"], uploaded_at=lines[0]["uploaded_at"],
                        header=header, data=data, bad=bad, parse_error=bool(bad) or header is None)
    return out


def typed(header, fields):
    row = {}
    for c in PLAN + ["NOTES"]:
        v = fields[header.index(c)] if c in header else None
        row[c] = year(v) if c == "YEAR" else month(v) if c in MONTHS else cell(v)
    return row


def key(row):
    return (strip(row["FORECAST"]), row["YEAR"], strip(row["PRODUCT"]), strip(row["METRIC"]))


def plan_rows(path: str):
    return [{k.upper(): v for k, v in r.items()} for r in pq.read_table(path).to_pylist()]


def outcomes(data_dir: str):
    files = parse_files(f"{data_dir}/plan_uploads.parquet")
    plan = plan_rows(f"{data_dir}/forecast_plan.parquet")
    seen = {}
    for r in plan:
        seen[key(r)] = seen.get(key(r), 0) + 1
    plan_repeats = any(n > 1 for n in seen.values())
    keys = set(seen)
    result, appended = {}, [dict(r, FORECAST=strip(r["FORECAST"]), PRODUCT=strip(r["PRODUCT"]),
                                 METRIC=strip(r["METRIC"])) for r in plan]
    for uid in sorted(files, key=lambda u: (files[u]["uploaded_at"], u)):
        f = files[uid]
        if f["parse_error"]:
            reason = "parse_error"
        elif set(f["header"]) != set(PLAN):
            reason = "column_mismatch"
        else:
            rows = [typed(f["header"], fl) for _, fl in f["data"]]
            ks = [key(r) for r in rows]
            if plan_repeats or len(set(ks)) != len(ks) or any(k in keys for k in ks):
                reason = "duplicate_key"
            else:
                reason = None
                keys.update(ks)
                appended += [{c: (strip(r[c]) if c in ("FORECAST", "PRODUCT", "METRIC") else r[c]) for c in PLAN}
                             for r in rows]
        result[uid] = (f["file_name"], reason is None, reason, len(f["data"]))
    return result, [tuple(r[c] for c in PLAN) for r in appended]
