"""Batch writers for reports, snapshots, versions and archives.

Writers never delete what they did not create: a snapshot is replaced by
writing a new version folder (``<root>/snapshot_version=<version>``) that readers prefer
once its ``_SUCCESS`` marker exists, and incremental publishing adds a
version holding only what changed. Large partitioned writes go through a
REBALANCE hint: adaptive execution splits a skewed output partition (a hot
provider's folder) over several tasks and merges small ones.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions.content import same_content
from dealscope.session import saved
from dealscope.sinks.folders import mounted, read_folders, write_folders
from dealscope.sources.feeds import _hadoop_path, path_exists


# Text files keep whole timestamps; Spark's default format cuts them to milliseconds.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV keeps spaces around values. An empty field is NULL and a quoted empty one
# is empty text, so no value may be taken for NULL when reading.
CSV_TEXT = {"header": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {**CSV_TEXT, "nullValue": "\0"}


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      fmt: str = "json", mode: str = "append", gather: bool = True) -> str:
    """Write ``df`` under ``path`` with one folder per value of
    ``partition_by``, adding files (``append``) or refusing an existing path
    (``errorifexists``). Without ``gather``, rows stay in the tasks that have them."""
    if mode not in ("append", "errorifexists"):
        raise ValueError("partitioned writes only add files")
    rows = df.hint("rebalance", *partition_by) if gather else df
    folder = mounted(df.sparkSession, path) if fmt == "json" else None
    if folder is None:
        (rows.write.format(fmt).mode(mode).option("timestampFormat", MICROSECONDS)
         .partitionBy(*partition_by).save(path))
    elif mode == "errorifexists" and path_exists(df.sparkSession, path):
        raise FileExistsError(path)
    else:
        write_folders(rows, folder, partition_by, {"timestampFormat": MICROSECONDS})
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """CSV with a header into a new folder. ``single_file`` moves the
    (already aggregated) rows to one writer task after the upstream work has
    run in parallel."""
    out = df.repartition(1) if single_file else df
    (out.write.mode("errorifexists").options(**CSV_TEXT)
     .option("timestampFormat", MICROSECONDS).csv(path))
    return path


# Version folders are named <root>/snapshot_version=<version>.
VERSION_KEY = "snapshot_version"


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, fmt: str = "json",
                   order_by: Sequence[str] = (), single_file: bool = False,
                   version: str | None = None) -> str:
    """Write the whole result as a new version folder under ``root``; it
    replaces earlier versions for readers (``read_snapshot``) once complete."""
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1) if order_by else out.repartition(1)
    path = f"{root.rstrip('/')}/{VERSION_KEY}={version or new_version()}"
    out.write.mode("errorifexists").format(fmt).save(path)
    return path


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Folders under ``root`` whose name starts with ``prefix`` and whose write
    has finished, in order of their names (folder metadata only)."""
    p, fs = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    paths = [f"{root.rstrip('/')}/{n}" for n in names if n.startswith(prefix)]
    return [path for path in paths if is_complete(spark, path)]


def snapshot_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete version folders under ``root``, oldest first."""
    return complete_folders(spark, root, f"{VERSION_KEY}=")


def read_snapshot(spark: SparkSession, root: str, fmt: str = "json", schema=None) -> DataFrame:
    """The newest complete snapshot version under ``root``."""
    versions = snapshot_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(versions[-1])


def publish_changes(df: DataFrame, root: str, key: str, fmt: str = "json") -> str:
    """Add a version folder under ``root`` holding only the rows of ``df``
    whose content differs from the newest published row of their ``key``, one
    folder per key value (``by_<key>=...``). Unchanged keys are not rewritten,
    nor is anything if none changed. Returns the newest version folder."""
    spark = df.sparkSession
    published = read_published(spark, root, key, df.schema, fmt)
    changed = df
    if published is not None:
        old = published.select(F.col(key).alias("_key"), F.to_json(F.struct(*df.columns)).alias("_old"))
        same = same_content(F.to_json(F.struct(*[df[c] for c in df.columns])), F.col("_old"))
        changed = saved(df.join(old, df[key].eqNullSafe(old["_key"]) & same, "left_anti"), "changed")
        if changed.isEmpty():
            return snapshot_versions(spark, root)[-1]
    path = f"{root.rstrip('/')}/{VERSION_KEY}={new_version()}"
    keyed = changed.withColumn(f"by_{key}", folder_key(changed, key))
    write_partitioned(keyed, path, [f"by_{key}"], fmt, mode="errorifexists")
    return path


def read_published(spark: SparkSession, root: str, key: str, schema, fmt: str = "json"):
    """For every key value, its row from the newest version that holds it;
    None when nothing has been published."""
    versions = snapshot_versions(spark, root)
    if not versions:
        return None
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    versioned = T.StructType(schema.fields + [T.StructField(VERSION_KEY, T.StringType())])
    if fmt == "json":
        rows = read_folders(spark, root, versioned, [VERSION_KEY], versions)
    else:
        folders = T.StructType(versioned.fields + [T.StructField(f"by_{key}", T.StringType())])
        rows = spark.read.format(fmt).schema(folders).option("basePath", root).load(versions)
    newest = Window.partitionBy(key).orderBy(F.col(VERSION_KEY).desc())
    return (rows.withColumn("_rank", F.row_number().over(newest))
            .where("_rank = 1").select(*schema.fieldNames()))


def write_version(df: DataFrame, root: str, version: int, name: str,
                  fmt: str = "json") -> str:
    """Write ``<root>/<version>/<name>-<version>`` once; a complete existing
    version is left untouched.

    Rows are written beside it and take its name when complete, so a failed
    run leaves no part of a version. A folder without ``_SUCCESS`` that already
    has the name is renamed, not mixed with the new rows."""
    spark, folder = df.sparkSession, f"{root.rstrip('/')}/{version}"
    path = f"{folder}/{name}-{version}.{fmt}"
    if is_complete(spark, path):
        return path
    run = uuid.uuid4().hex[:8]
    df.write.mode("errorifexists").format(fmt).save(f"{folder}/_written-{name}-{run}")
    written, fs = _hadoop_path(spark, f"{folder}/_written-{name}-{run}")
    target, _ = _hadoop_path(spark, path)
    if fs.exists(target):
        fs.rename(target, _hadoop_path(spark, f"{folder}/_incomplete-{name}-{run}")[0])
    if not fs.rename(written, target):
        raise OSError(f"cannot name the finished version {path}")
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once a write to ``path`` has finished (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


# Layouts of the per-deal sample archive: by size, by provider and size, and
# by label and provider, each ending with the day.
DEAL_SAMPLE_LAYOUTS = (
    ("piece_size", "date"),
    ("provider", "piece_size", "date"),
    ("label", "provider", "date"),
)


def folder_key(df: DataFrame, c: str):
    """A partition value that fits in a folder name, whose limit is 255 bytes.

    Text of any length is named by its first characters and a digest, which
    also keeps '' and NULL apart; other values are named as they are. The rows
    keep the full value."""
    col = F.col(c)
    if not isinstance(df.schema[c].dataType, T.StringType):
        return col
    return F.concat(F.substring(F.regexp_replace(col, r"[^\w.-]", "_"), 1, 40), F.lit("-"),
                    F.substring(F.sha2(col, 256), 1, 32))


def write_archive(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "json") -> str:
    """Write rows with all their columns, in a folder ``by_<key>`` per key."""
    keyed = df.select("*", *[folder_key(df, c).alias(f"by_{c}") for c in keys])
    return write_partitioned(keyed, path, [f"by_{c}" for c in keys], fmt)


def write_layouts(df: DataFrame, root: str, layouts=DEAL_SAMPLE_LAYOUTS,
                  fmt: str = "json") -> list[str]:
    """Write ``df`` once per layout under ``<root>/<layout columns>``; partition
    columns are duplicated so every copy keeps all of its columns."""
    paths = []
    for layout in layouts:
        path = f"{root.rstrip('/')}/{'_'.join(layout)}"
        paths.append(write_archive(df, path, layout, fmt))
    return paths
