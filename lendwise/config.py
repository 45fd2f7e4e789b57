"""Where jobs keep their tables, checkpoints and models.

Everything a job writes goes below one shared root so that a cluster can point
all of it at a distributed file system:

* ``spark.lendwise.output.dir`` if the session sets it,
* otherwise ``<spark.sql.warehouse.dir>/lendwise``.

Each input dataset gets its own sub-folder (named after the input folder), so
jobs over different inputs never overwrite each other's tables.

Checkpoints (``DataFrame.checkpoint``) use the session's ``spark.checkpoint.dir``;
only when that is unset do we derive one below the output root. Streaming state lies
beside the tables that the streams keep.
"""

from __future__ import annotations

import hashlib
import os
import posixpath

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.lendwise.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_root(spark: SparkSession) -> str:
    """Root folder for every table, model and stream state the jobs write."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse, "lendwise")
    return root.rstrip("/")


def dataset_tag(root: str) -> str:
    """Short, stable folder name for an input dataset location."""
    norm = os.path.normpath(_strip_scheme(root))
    base = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of output table ``name`` for the input dataset at ``root``."""
    return posixpath.join(output_root(spark), dataset_tag(root), name)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; one below the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not current:
            current = posixpath.join(output_root(spark), "_checkpoints")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).exists(found)


def stream_checkpoint(spark: SparkSession, root: str, name: str) -> str:
    """Checkpoint location of streaming query ``name`` over the dataset at ``root``.

    It lies beside the tables that the stream keeps. The session's own checkpoint folder
    is new for every application, and a restarted stream would begin anew there.
    """
    return table_path(spark, root, f"stream_checkpoints/{name}")
