"""Small file-system helpers (Hadoop FileSystem, so they work on any cluster store).

Used for commit markers and for listing committed gold versions. Folders are
only ever deleted by the run that created them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file at ``path`` (fails if it exists)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small file written by :func:`write_text`."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never a path that came from outside)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(p) if s.isFile() and str(s.getPath().getName()).endswith(suffix))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a file into place (how a finished file lands in a watched folder)."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")
