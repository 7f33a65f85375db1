"""Compare a Spark result with reference rows as multisets, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (int, bool, str, dt.date)):
        return v
    return v


def normalized_rows(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _canonical_json(rows: list[tuple], positions: list[int]) -> list[tuple]:
    out = []
    for r in rows:
        r = list(r)
        for i in positions:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True, ensure_ascii=False)
        out.append(tuple(r))
    return out


def diff(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 5,
         columns: list[str] | None = None) -> str:
    """Empty string when equal as multisets, else a short description of the difference.

    Columns whose name ends in ``_json`` are compared by parsed value, not by text.
    """
    if columns:
        positions = [i for i, c in enumerate(columns) if c.endswith("_json")]
        spark_rows, ref_rows = _canonical_json(spark_rows, positions), _canonical_json(ref_rows, positions)
    a, b = normalized_rows(spark_rows), normalized_rows(ref_rows)
    if a == b:
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, reference {len(b)} rows\nonly in spark: {only_a}\nonly in reference: {only_b}"
