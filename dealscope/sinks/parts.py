"""Tables that streams extend by one part per micro-batch, each batch once.

A part is a folder ``part=<first batch>-<last batch>-<run>`` that counts once it is
complete. A batch that is repeated after a restart finds its part and adds nothing;
a part that was left incomplete is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dealscope.sinks.files import complete_folders

PREFIX = "part="


def batches_of(path: str) -> tuple[int, int]:
    """First and last batch that a part holds."""
    first, last, _ = path.rsplit(PREFIX, 1)[1].split("-")
    return int(first), int(last)


def new_part(root: str, first: int, last: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{first:012d}-{last:012d}-{uuid.uuid4().hex[:8]}"


def current_parts(spark: SparkSession, root: str) -> list[str]:
    """Complete parts that hold every batch once: merged ones before those they cover."""
    chosen: list[str] = []
    reached = -1
    found = [(batches_of(p), p) for p in complete_folders(spark, root, PREFIX)]
    for (first, last), path in sorted(found, key=lambda x: (x[0][0], -x[0][1], x[1])):
        if first > reached:
            chosen.append(path)
            reached = last
    return chosen


def adding(root: str, write: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that has ``write`` put each batch into a part of its own, once."""
    def add(batch: DataFrame, number: int) -> None:
        parts = map(batches_of, current_parts(batch.sparkSession, root))
        if not any(first <= number <= last for first, last in parts):
            write(batch, new_part(root, number, number))
    return add
