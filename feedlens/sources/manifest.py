"""File manifests: which input files an incremental job has already processed.

Event logs usually grow by new files. A job that records the files it processed (path, size and
modification time) can find new rows by reading only files it has not seen, instead of scanning
all history. If a recorded file changed or disappeared, the log was rewritten (compacted, or
replaced); the caller then falls back to comparing content.

A manifest lists files, not rows, so it is as large as the table's file listing, which Spark's
own file index also holds on the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from feedlens.sources.sinks import read_if_exists

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.LongType()),
    ]
)

FileEntry = tuple[str, int, int]


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """Data files under ``path`` (one file or a folder, recursively) as (path, size, modified).

    Hidden and bookkeeping files (names starting with '.' or '_') are skipped, as Spark skips
    them when reading.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    files = fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if name.startswith(".") or name.startswith("_"):
            continue
        out.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return sorted(out)


def read_manifest(spark: SparkSession, manifest_path: str) -> dict[str, dict[str, tuple[int, int]]] | None:
    """The recorded files per table, or None when no run has recorded any."""
    table = read_if_exists(spark, manifest_path, MANIFEST_SCHEMA)
    if table is None:
        return None
    out: dict[str, dict[str, tuple[int, int]]] = {}
    for r in table.collect():
        out.setdefault(r.table_name, {})[r.path] = (r.size, r.modified)
    return out


def new_files(recorded: dict[str, tuple[int, int]], current: list[FileEntry]) -> list[str] | None:
    """Paths in ``current`` that were not recorded; None if a recorded file changed or is gone."""
    now = {p: (size, modified) for p, size, modified in current}
    for p, stamp in recorded.items():
        if now.get(p) != stamp:
            return None
    return [p for p, _, _ in current if p not in recorded]


def save_manifest(spark: SparkSession, files: dict[str, list[FileEntry]], manifest_path: str) -> None:
    """Records the files a successful run was based on (replacing the previous record)."""
    rows = [(table, p, size, modified) for table, entries in files.items() for p, size, modified in entries]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(manifest_path)
