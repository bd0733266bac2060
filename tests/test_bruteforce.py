"""Queries without reference SQL, checked against plain-Python versions on sf0.01."""

import datetime as dt
import json
import os
import re

import pandas as pd
from quarry.plans import  questions

NAME = re.compile(r"^(\w+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$", re.A)


def _table(root, name, **kw):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"), **kw)


def _json_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _int32(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v) if -(2**31) <= int(v) < 2**31 else None
    return None


def test_title_history(spark, sf001):
    ev = _table(sf001, "item_events")

    def day(s):
        if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return None
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None

    ev["day"] = ev.ds.map(day)
    rec = ev[ev.day.notna() & ev.id.between(-(2**31), 2**31 - 1) & ev.text.notna()].drop_duplicates("event_id")
    want = set()
    for qid, g in rec.sort_values(["id", "day", "emitted_at", "event_id"]).groupby("id"):
        vers, prev = [], None
        for r in g.itertuples():
            if not vers or r.text != prev:
                vers.append((r.text, r.day))
            prev = r.text
        for i, (t, d) in enumerate(vers):
            nxt = vers[i + 1][1] if i + 1 < len(vers) else None
            want.add((int(qid), i + 1, t, d, nxt, nxt is None))
    assert {tuple(x) for x in questions.question_history(spark, sf001).collect()} == want


def test_emitted_vs_landed(spark, sf001):
    from quarry.plans.checks import emitted_vs_landed

    ev = _table(sf001, "item_events")
    emitted = {}
    for ds in ev.ds:
        if ds is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", ds):
            try:
                d = dt.date.fromisoformat(ds)
            except ValueError:
                continue
            emitted[d] = emitted.get(d, 0) + 1
    landed = {}
    for r in _table(sf001, "landing_lines").itertuples():
        name = next((s for s in r.path.split("/") if s.endswith(".json")), "")
        m = NAME.match(name)
        if not m or m.group(1) != "questions":
            continue
        try:
            d = dt.date.fromisoformat(m.group(2))
            o = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(o, dict):
            landed[d] = landed.get(d, 0) + 1
    want = {d: (emitted.get(d, 0), landed.get(d, 0)) for d in set(emitted) | set(landed)}
    got = {r.ds: (r.num_emitted, r.num_landed) for r in emitted_vs_landed(spark, sf001).collect()}
    assert got == want
