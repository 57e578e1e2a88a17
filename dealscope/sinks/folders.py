"""JSON lines in one folder per key, for very many folders.

On a mounted file system, Spark's writer starts a process per file to set its
permissions, and its reader a task per folder to list it. Both take far longer
than the few rows of such a folder. So tasks write, list and read these files
themselves. Names and layout are those of Spark's writer.

Rows are written beside the target and moved there when all are complete: readers
never see a part of a write, and a task that is repeated replaces its own files.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.sources.feeds import _hadoop_path

# Characters that Spark writes as %XX in names of folders.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\{\[\]^\x7f]""")
# Names that readers see.
SHOWN = re.compile(r"(?![._])|_.*=", re.DOTALL)
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
BATCH_BYTES = 4_000_000
BATCH_FILES = 5_000
READ_BYTES = 1_000_000


def mounted(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a mounted file system; None in other stores."""
    p, fs = _hadoop_path(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_folders(df: DataFrame, path: str, keys: Sequence[str], options: dict[str, str]) -> None:
    """Add the rows of ``df`` under ``path``, a plain path that all executors see.
    Each partition of ``df`` adds one file to each folder that it has rows of."""
    run = uuid.uuid4().hex[:12]
    written = os.path.join(os.path.dirname(path.rstrip("/")), f"_written-{run}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{run}.json"
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for values, group in groupby(rows, key=lambda row: row[0]):
            names = [ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", v) if v else NO_VALUE for v in values]
            folder = os.path.join(written, *[f"{key}={v}" for key, v in zip(keys, names)])
            os.makedirs(folder, exist_ok=True)
            unfinished = os.path.join(folder, f".{name}-{task.taskAttemptId()}")
            with open(unfinished, "wb") as out:
                out.writelines(line + b"\n" for _, line in group)
            os.replace(unfinished, os.path.join(folder, name))
        yield from ()

    # Empty and missing values share a folder, so they are made equal: a group is a folder.
    values = F.array(*[F.nullif(F.col(c).cast("string"), F.lit("")) for c in keys])
    line = F.to_json(F.struct(*[c for c in df.columns if c not in keys]), options).cast("binary")
    rows = df.select(values.alias("folder"), line.alias("line")).sortWithinPartitions("folder")
    os.makedirs(written)
    rows.mapInArrow(write, "written long").write.format("noop").mode("overwrite").save()
    with open(os.path.join(written, "_SUCCESS"), "wb"):
        pass
    move_into(written, path.rstrip("/"))


def move_into(source: str, target: str) -> None:
    """Give ``source`` the name ``target``, or its content to a folder of that name."""
    if os.path.isdir(source) and os.path.isdir(target):
        for name in os.listdir(source):
            move_into(os.path.join(source, name), os.path.join(target, name))
        os.rmdir(source)
    else:
        os.replace(source, target)


def file_lister() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does to list the files under named paths, thousands to a batch.
    It is a function of its own text, so that tasks need no copy of this module."""
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(paths, pa.string())],
                                              ["name", "path"])

        names, paths = [], []
        for name, top in (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            if os.path.isfile(top):
                names.append(name)
                paths.append(top)
            for folder, below, found in os.walk(top):
                below[:] = filter(SHOWN.match, below)
                found = list(filter(SHOWN.match, found))
                names += [name] * len(found)
                paths += [os.path.join(folder, file) for file in found]
                if len(paths) >= BATCH_FILES:
                    yield batch()
                    names, paths = [], []
        yield batch()

    return files


def stored_files(spark: SparkSession, folders: dict[str, str], tasks: int) -> DataFrame:
    """Every file under the plain paths of ``folders``, with the path's name."""
    def tops(path: str) -> list[str]:
        """Parts of ``path`` for tasks to look through, from as deep as it takes to have enough."""
        found, deeper = [path], True
        while deeper and len(found) < tasks:
            below = [[p] if os.path.isfile(p) else [os.path.join(p, name) for name in os.listdir(p) if SHOWN.match(name)]
                     for p in found]
            deeper = any(not os.path.isfile(p) for p in found)
            found = [p for paths in below for p in paths]
        return found

    parts = [(name, part) for name, path in folders.items() for part in tops(path)]
    return (spark.createDataFrame(parts, "name string, path string").repartition(tasks, "path")
            .mapInArrow(file_lister(), "name string, path string").repartition(tasks, "path"))


def count_lines(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The number of lines under each of the named plain paths, all in one pass."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = Counter()
        for name, path in (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            last = b"\n"
            with open(path, "rb", buffering=0) as file:
                while part := file.read(READ_BYTES):
                    lines[name] += part.count(b"\n")
                    last = part[-1:]
            lines[name] += last != b"\n"  # a last line without an end
        yield pa.RecordBatch.from_arrays([pa.array(lines.keys(), pa.string()), pa.array(lines.values(), pa.int64())],
                                         ["name", "lines"])

    counted = (stored_files(spark, folders, spark.sparkContext.defaultParallelism)
               .mapInArrow(count, "name string, lines long"))
    none = spark.createDataFrame([(name, 0) for name in folders], "name string, lines long")
    return counted.union(none).groupBy("name").agg(F.sum("lines").alias("lines"))


def read_lines(spark: SparkSession, paths: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Every line of the files under plain ``paths``, with the values that ``keys``
    have in the names of its folders."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(folders, pa.list_(pa.string()))],
                                              ["line", "folder"])

        found, folders, size = [], [], 0
        for path in (path for b in batches for path in b.column(1).to_pylist()):
            named = dict(part.split("=", 1) for part in path.split("/") if "=" in part)
            values = [None if named[key] == NO_VALUE else unquote(named[key]) for key in keys]
            with open(path, "rb") as file:
                for line in file:
                    found.append(line.rstrip(b"\n"))
                    folders.append(values)
                    size += len(line) + 50
                    if size > BATCH_BYTES:
                        yield batch()
                        found, folders, size = [], [], 0
        yield batch()

    tasks = 4 * spark.sparkContext.defaultParallelism
    return (stored_files(spark, {path: path for path in paths}, tasks)
            .mapInArrow(lines, "line binary, folder array<string>")
            .select(F.col("line").cast("string").alias("line"), "folder"))


def read_folders(spark: SparkSession, root: str, schema, keys: Sequence[str] = (),
                 only: Sequence[str] | None = None) -> DataFrame:
    """Rows of JSON lines under ``root``, or under the folders ``only`` of it. The
    columns ``keys`` come from the names of folders, the others from the lines."""
    paths = [mounted(spark, path) for path in (only or [root])]
    if None in paths:
        return (spark.read.schema(schema).option("basePath", root).json(list(only or [root]))
                .select(*schema.fieldNames()))
    rows = read_lines(spark, paths, keys).select(F.from_json("line", schema).alias("row"), "folder")
    return rows.select(*[F.col("folder")[keys.index(f.name)].cast(f.dataType).alias(f.name) if f.name in keys
                         else F.col("row")[f.name].alias(f.name) for f in schema.fields])
