"""Vectors in Arrow list columns as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of doubles) for each vector length in the column.

    Null and empty vectors and those that hold null, NaN or infinite
    components are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64())
        found = pc.fill_null(values, float("nan")).to_numpy().reshape(-1, length)
        whole = np.isfinite(found).all(axis=1)
        if whole.any():
            yield rows[whole], found[whole]
