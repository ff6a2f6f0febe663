"""Small file-system helpers over the Hadoop FileSystem API (local, HDFS or object stores)."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A Spark output folder whose job finished: it holds the committer's _SUCCESS marker."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of every file's path, size and modification time under the given paths."""
    entries = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            entries.append((path, -1, -1))
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
    entries.sort()
    return hashlib.sha256(json.dumps(entries).encode()).hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or a page) in one piece."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
