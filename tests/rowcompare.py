"""Compare a Spark result with a DuckDB result as bags of rows.

Timestamps are compared as epoch microseconds, floats to 1e-9 relative
tolerance, and everything else exactly; row order never matters.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(r) for r in df.select(cols).collect()]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (value - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
            f = float(v)
            out.append((1, round(f, 6) if math.isfinite(f) else 0.0, "" if math.isfinite(f) else str(f)))
        else:
            out.append((2, 0.0, repr(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "__int__") and hasattr(b, "__int__") and not isinstance(a, (str, bytes)):
        return int(a) == int(b) and float(a) == float(b)
    return a == b


def assert_same_bag(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    if all(not any(isinstance(v, float) for v in r) for r in actual + expected):
        a, e = Counter(map(_hashable, actual)), Counter(map(_hashable, expected))
        if a != e:
            missing = list((e - a).elements())[:5]
            extra = list((a - e).elements())[:5]
            raise AssertionError(f"{context}: rows differ; missing {missing}; unexpected {extra}")
        return
    for x, y in zip(sorted(actual, key=_key), sorted(expected, key=_key)):
        assert len(x) == len(y), f"{context}: width {len(x)} vs {len(y)}"
        assert all(_close(a, b) for a, b in zip(x, y)), f"{context}: {x} != {y}"


def _hashable(row: tuple) -> tuple:
    return tuple(int(v) if _is_decimal_int(v) else v for v in row)


def _is_decimal_int(v) -> bool:
    return isinstance(v, Decimal) and v == v.to_integral_value()
