"""Vectors as whole numbers, and totals over all of them.

Whole numbers keep sums and distances exact in any order of the rows. Components
beyond ``LARGEST`` (after scaling) count as that, so that distances fit a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 24


def complete(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
                               & ~F.isnan(x.cast("double"))), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times scale, rounded down."""
    limit = float(LARGEST)
    return F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int"))


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype("i8")


def totals(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of the arrays that part() makes of all batches; only cells of one array reach the driver."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, "i8")
        for batch in batches:
            if batch.num_rows:
                total += part(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["cell", "value"])

    found = rows.mapInArrow(cells, "cell long, value long").groupBy("cell").agg(F.sum("value")).collect()
    result = np.zeros(shape, "i8")
    for cell, value in found:
        result.flat[cell] = value
    return result
