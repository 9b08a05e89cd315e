"""Committed folders of a stored table, made visible by small commit files.

A job writes its rows into a new folder, then records that folder in a
commit file named by a sequence number under ``_commits``. Readers see
only folders named by commit files, so a job stopped before its commit
leaves nothing visible and a rerun starts from the last commit. The commit
file is written under a temporary name and renamed, which the Hadoop file
systems make atomic.
"""

import json
import os
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def commits(spark: SparkSession, table: str) -> list:
    """The table's commit records in sequence order (each a dict with at least ``seq`` and ``folder``)."""
    fs, p = _path(spark, os.path.join(table, "_commits"))
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.endswith(".json"):
            continue
        stream = fs.open(status.getPath())
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        out.append(json.loads(text))
    return sorted(out, key=lambda c: c["seq"])


def new_folder(table: str, kind: str) -> str:
    """A fresh data folder inside the table for one job run."""
    return os.path.join(table, "data", f"{kind}-{uuid.uuid4().hex}")


def commit(spark: SparkSession, table: str, record: dict) -> None:
    """Make ``record`` (with ``seq`` and ``folder``) visible; fails if that sequence number exists."""
    final = os.path.join(table, "_commits", f"{record['seq']:010d}.json")
    fs, target = _path(spark, final)
    _, temp = _path(spark, final + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(temp, False)
    try:
        out.write(bytearray(json.dumps(record).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(temp, target):
        fs.delete(temp, False)
        raise RuntimeError(f"commit {record['seq']} of {table} already exists")
