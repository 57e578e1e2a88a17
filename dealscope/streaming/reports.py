"""Start streaming reports: append sinks for closed windows, snapshot sinks
for latest state and rollups.

Every query has its own checkpoint, so a restart resumes where it stopped
and no window is emitted twice. ``trigger`` is a dict for
``DataStreamWriter.trigger`` (one minute by default; ``{"availableNow":
True}`` drains what has landed and stops).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealscope.sinks.files import MICROSECONDS, VERSION_KEY, new_version, write_partitioned
from dealscope.sinks.folders import mounted
from dealscope.sources.feeds import _hadoop_path, path_exists

ONE_MINUTE = {"processingTime": "1 minute"}


@contextmanager
def state_partitions(df: DataFrame, n: int | None):
    """Start queries with ``n`` state partitions.

    A stateful query fixes its partition count when it first starts (it is
    stored in the checkpoint), taking it from ``spark.sql.shuffle.partitions``
    of a copy of the session made at start; the session setting is restored
    right after, so other work keeps its own value.
    """
    if not n:
        yield
        return
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def start_append(df: DataFrame, name: str, path: str, checkpoint: str,
                 partition_by: Sequence[str] = (), fmt: str = "json",
                 trigger: dict | None = None, partitions: int | None = None,
                 wide: bool = False) -> StreamingQuery:
    """Append each window once, when the watermark closes it.

    With ``partition_by``, rows are first grouped by those columns so each
    output folder gets one file per micro-batch instead of one per state
    partition; the rows are already aggregated, so this shuffle is small.
    Folders of ``wide`` reports hold a row for each of very many keys: there,
    every state partition writes its own rows, and no task a whole folder.

    JSON lines in such folders on a mounted file system lie under ``batch=<number>``,
    which appears when the micro-batch is complete; a batch repeated after a
    restart finds it and adds nothing.
    """
    if partition_by and fmt == "json" and mounted(df.sparkSession, path):
        def add(batch: DataFrame, number: int) -> None:
            folder = f"{path.rstrip('/')}/batch={number:09d}"
            if not path_exists(batch.sparkSession, folder):
                write_partitioned(batch, folder, partition_by, gather=not wide)

        writer = df.writeStream.queryName(name).outputMode("append").foreachBatch(add)
        with state_partitions(df, partitions):
            return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_MINUTE)).start()
    if partition_by and not wide:
        df = df.repartition(*partition_by)
    writer = (df.writeStream.queryName(name).outputMode("append").format(fmt)
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("timestampFormat", MICROSECONDS)
              .trigger(**(trigger or ONE_MINUTE)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    with state_partitions(df, partitions):
        return writer.start()


def start_snapshot(df: DataFrame, name: str, path: str, checkpoint: str,
                   shape: Callable[[DataFrame], DataFrame] | None = None,
                   fmt: str = "json", output_mode: str = "complete",
                   single_file: bool = False, trigger: dict | None = None,
                   partitions: int | None = None,
                   partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Keep the newest snapshot under ``path`` equal to the whole current result.

    After every micro-batch the complete state (optionally reshaped by
    ``shape``, e.g. a second rollup) is written as a new version folder named
    by the time, and the version this run wrote before is removed. A batch
    repeated after a restart makes a newer version with the same rows; a
    version that a failed run left incomplete is never read. Readers take the newest
    complete version (``sinks.files.read_snapshot``); ``partition_by`` gives
    each value (e.g. each bridge kind) its own folder inside a version. The
    state itself lives in the checkpoint, so a restart continues from it.
    """
    written: list[str] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        if single_file:
            out = out.repartition(1)
        version = f"{path.rstrip('/')}/{VERSION_KEY}={new_version()}"
        (out.write.mode("errorifexists").format(fmt).option("timestampFormat", MICROSECONDS)
         .partitionBy(*partition_by).save(version))
        for old in written:
            remove_own_folder(batch.sparkSession, old)
        written[:] = [version]

    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .foreachBatch(replace).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or ONE_MINUTE)))
    with state_partitions(df, partitions):
        return writer.start()


def wait_all(queries: Sequence[StreamingQuery], drain: bool) -> None:
    """Block until draining queries finish; re-raise the first failure."""
    if not drain:
        return
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def remove_own_folder(spark, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)
