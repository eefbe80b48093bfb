"""Small file-system helpers that go through Hadoop's FileSystem API.

Using the cluster's own file system client (rather than Python's ``os``) keeps every
path valid on HDFS, object stores and local disks alike, and lets the driver write a
small marker file atomically with create-if-absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False if it already exists (another writer won).

    The text is written under another name first, so a writer that stops halfway leaves
    no unfinished file at ``path``.
    """
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        return False
    jvm = spark._jvm
    draft = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    try:
        if fs.getUri().getScheme() == "file":  # a local rename would replace the other writer's file
            os.link(draft.toUri().getPath(), p.toUri().getPath())
        else:
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(draft, p, options)
    except Exception as exc:
        if "exists" in str(exc).lower():
            return False
        raise
    finally:
        if fs.exists(draft):
            fs.delete(draft, False)
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the current run created itself (never a caller's path)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor can reach.
    Only a local-mode session without one gets a local folder (one per user, so
    separate local processes can share what they build).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        root = os.path.join(tempfile.gettempdir(), f"starmart-scratch-{os.getuid()}")
        os.makedirs(root, exist_ok=True)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_of(spark: SparkSession, paths: list[str]) -> str:
    """A value that changes when a file below one of ``paths`` is added, removed or rewritten.

    Spark lists the files; their contents are not read. Missing paths count as empty.
    """
    there = [p for p in paths if exists(spark, p)]
    if not there:
        return "empty"
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(there)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return ":".join(str(x) for x in listed.agg(F.count("*"), F.sum(mark)).first())


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the scratch root that no other run uses."""
    return f"{scratch_root(spark)}/{label}-{os.getpid()}-{uuid.uuid4().hex[:12]}"
