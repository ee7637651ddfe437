"""Small helpers shared by the tests."""

from __future__ import annotations

import math

import pyarrow.parquet as pq


def rows(df, *cols):
    """Collect a DataFrame as a sorted list of tuples of the given columns."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def table(folder, name, columns=None):
    return pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
