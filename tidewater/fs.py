"""Driver-side file-system metadata through Hadoop's FileSystem API.

Only names, sizes and flags pass through here, never table data.  Works for
any file system the cluster is configured for (local, HDFS, object stores).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

STREAM_BATCH_BYTES = 1 << 40


def stream_options(max_files: int | None = None) -> dict[str, str]:
    """Options of every file stream.

    A file counts as new however old its modification time is.  A backlog is
    read in batches of ``max_files`` files, or of about a tebibyte.
    """
    size = {"maxFilesPerTrigger": str(max_files)} if max_files else {"maxBytesPerTrigger": str(STREAM_BATCH_BYTES)}
    return {"maxFileAge": "36500d"} | size


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """(uri, size) of the visible data files below ``path``, as they are found.

    Names starting with '.', or with '_' unless they are partition folders
    ('_name=value'), are skipped (checksums, markers, logs), as Spark's own
    readers skip them.
    """
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        rel = str(p.toUri().getPath())[len(str(hpath.toUri().getPath())):]
        if any(_hidden(part) for part in rel.split("/") if part):
            continue
        yield str(p.toString()), int(st.getLen())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(uri, size) of all visible data files below ``path``; for folders known to hold few."""
    return sorted(_files(spark, path))


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether any visible data file lies below ``path``; the listing stops at the first."""
    return any(True for _ in _files(spark, path))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of everything below ``path``, in one file-system call."""
    fs, hpath = _path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this package created earlier in the same run."""
    fs, hpath = _path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _path(spark, src)
    return bool(fs.rename(hsrc, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (pointers and markers), replacing it."""
    fs, hpath = _path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by ``write_text``; None when absent."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
