"""Look up and write single files on any storage that Spark reads.

Jobs keep state and outputs in folders that may be URLs of a shared store, so
they are listed with Hadoop's file system classes and never with ``os``.
"""

from __future__ import annotations

from pyspark import SparkContext


def _open(path: str):
    sc = SparkContext._active_spark_context
    at = sc._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(sc._jsc.hadoopConfiguration())


def join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/"), *parts[1:]])


def exists(path: str) -> bool:
    at, files = _open(path)
    return files.exists(at)


def is_file(path: str) -> bool:
    at, files = _open(path)
    return files.exists(at) and files.getFileStatus(at).isFile()


def children(path: str) -> list[str]:
    """Names in a folder in ascending order; none if there is no such folder."""
    at, files = _open(path)
    return sorted(s.getPath().getName() for s in files.listStatus(at)) if files.exists(at) else []


def write_bytes(path: str, data: bytes) -> None:
    at, files = _open(path)
    out = files.create(at, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
