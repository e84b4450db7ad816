"""Arrow columns of vectors as dense matrices."""

from __future__ import annotations

import numpy as np


def usable_rows(column) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the usable vectors, and these vectors as rows of doubles.

    A vector is usable if neither it nor any component is null and all are finite.
    Shorter vectors are filled up with zeros.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    column = column.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(column.flatten(), float("nan")).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), lengths)
    good = pc.is_valid(column).to_numpy(zero_copy_only=False).copy()
    good[row[~np.isfinite(values)]] = False
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(column), max(int(lengths[good].max(initial=1)), 1)))
    inside = good[row]
    matrix[row[inside], place[inside]] = values[inside]
    return np.flatnonzero(good), matrix[good]
