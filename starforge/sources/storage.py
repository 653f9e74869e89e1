"""Folder operations on any Hadoop-compatible file system, plus job folders.

Jobs write under a workspace folder: the ``starforge.workspace`` setting when
present, else a folder beside the sessions' own checkpoints, so that a later
session finds what an earlier one left.  The
helpers use Hadoop's FileSystem through the session, so the same code works on
local disks and on cluster storage.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

from starforge.operators.keys import ensure_checkpoint_dir


def workspace(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get("starforge.workspace", None)
    if not base:
        # Spark gives every session a new folder inside the configured one.
        base = ensure_checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/starforge-workspace"
    return "/".join([base.rstrip("/"), *parts])


def fingerprint(*parts: str) -> str:
    """A short stable id for a combination of inputs (paths, settings)."""
    h = hashlib.sha1()
    for p in parts:
        h.update(str(p).encode())
        h.update(b"\0")
    return h.hexdigest()[:16]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every data file at or under ``path``, in order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        if f.getPath().getName()[0] not in "._":
            found.append((str(f.getPath()), int(f.getLen()), int(f.getModificationTime())))
    return sorted(found)


def replace_folder(spark: SparkSession, new: str, path: str) -> None:
    """Move the finished folder ``new`` to ``path``; a folder that was there is kept aside, not deleted."""
    fs, p = _fs(spark, path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(p):
        fs.rename(p, jvm_path(new + ".replaced"))
    fs.mkdirs(p.getParent())
    fs.rename(jvm_path(new), p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself in this run; never call it for any other path."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without hidden ones, in order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(n for s in fs.listStatus(p) if not (n := str(s.getPath().getName())).startswith("."))


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file atomically: written aside, then renamed into place.

    An existing file is never replaced; the call returns False instead, so
    callers that publish new states write new names (versioned files).
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return not fs.exists(p) and bool(fs.rename(tmp, p))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, which may be compressed."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(p)
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line or ""


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by a finished Spark job carries a _SUCCESS marker."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def abs_root(root: str) -> str:
    return root if "://" in root or root.startswith("file:") else os.path.abspath(root)
