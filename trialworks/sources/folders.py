"""Hadoop file system helpers for scratch workspaces and atomic output publishing."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from trialworks.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Workspaces allocated by this process, keyed by their shared parent folder.
_workspaces: dict[str, str] = {}


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if the output path already exists, so that the job fails fast."""
    if exists(spark, path):
        raise FileExistsError(f"the output folder exists already: {path}")


def list_child_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return sorted child names matching a glob, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_path(spark, f"{path}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a string to a new file from the driver, without launching a Spark job."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def concat_files(spark: SparkSession, source_paths: Sequence[str], path: str) -> None:
    """Concatenate the source files, in order, into a new file. The sources are not deleted."""
    fs, hadoop_path = _resolve_path(spark, path)
    output_stream = fs.create(hadoop_path, False)
    try:
        for source_fs, source_path in (
            _resolve_path(spark, source) for source in source_paths
        ):
            input_stream = source_fs.open(source_path)
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()
    finally:
        output_stream.close()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder, accessible to all executors.

    Uses ``spark.checkpoint.dir``, falling back to the path passed to ``setCheckpointDir``. One
    of them must be set except in local mode, which defaults to a temporary folder.
    """
    root = _get_shared_folder(spark)
    workspace = _workspaces.setdefault(root, f"{root}/trialworks-{uuid.uuid4().hex}")
    return f"{workspace}/{prefix}-{uuid.uuid4().hex}"


def cleanup_workspace(spark: SparkSession) -> None:
    """Delete this process's scratch folders, invalidating any DataFrames that read from them."""
    while _workspaces:
        _, workspace = _workspaces.popitem()
        fs, hadoop_path = _resolve_path(spark, workspace)
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to ``path`` on success.

    An interruption never leaves partial output at ``path``. If the folder already exists,
    FileExistsError is raised unless ``replace`` is set, in which case the old folder is kept
    as a sibling named ``_replaced-<name>-<id>``.
    """
    if not replace:
        require_path_absent(spark, path)
    fs, target = _resolve_path(spark, path)
    suffix = f"{target.getName()}-{uuid.uuid4().hex}"
    staging = _sibling_path(spark, target, f"_staging-{suffix}")
    fs.mkdirs(staging)
    try:
        yield staging.toString()
        if replace and fs.exists(target):
            _rename(fs, target, _sibling_path(spark, target, f"_replaced-{suffix}"))
        require_path_absent(spark, path)
        _rename(fs, staging, target)
    except Exception:
        fs.delete(staging, True)
        raise


def _get_shared_folder(spark: SparkSession) -> str:
    configured_folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if folder := configured_folder or spark.sparkContext.getCheckpointDir():
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _local_temp_folder()


@functools.cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="trialworks-")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def _sibling_path(
    spark: SparkSession, hadoop_path: JavaObject, name: str
) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(hadoop_path.getParent(), name)


def _rename(fs: JavaObject, source: JavaObject, target: JavaObject) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not rename {source.toString()} to {target.toString()}")
