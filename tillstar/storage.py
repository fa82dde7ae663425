"""Small file-system calls on the cluster's storage (HDFS, object stores, local).

Spark's DataFrame API reads and writes tables but cannot list a folder,
publish a one-line pointer or remove an abandoned version. These helpers
use the Hadoop ``FileSystem`` that Spark itself is configured with, so the
same code works on every storage Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Storage:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self._conf), jpath

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def list_names(self, folder: str) -> list[str]:
        """Names of the entries directly inside ``folder`` (empty if absent)."""
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file so that readers see all of it or none of it.

        The bytes go to a hidden sibling first and are renamed into place,
        which is atomic on HDFS and on local disks.
        """
        fs, p = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(
            p.getParent(), "._" + p.getName() + ".tmp"
        )
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p):
            fs.delete(p, False)
        if not fs.rename(tmp, p):
            raise OSError(f"could not publish {path}")

    def write_new_text(self, path: str, text: str) -> bool:
        """Write a small text file unless ``path`` exists; false if it does.

        Of several writers, the first rename wins: HDFS refuses to rename onto a file.
        """
        fs, p = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._{p.getName()}.{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.exists(p) and fs.rename(tmp, p):
            return True
        fs.delete(tmp, False)
        if not fs.exists(p):
            raise OSError(f"could not publish {path}")
        return False

    def write_bytes(self, path: str, data: bytes) -> None:
        """Write a small file in one piece (hidden sibling, then rename)."""
        fs, p = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), "._" + p.getName() + ".tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        if not fs.exists(p) and not fs.rename(tmp, p):
            raise OSError(f"could not publish {path}")
        if fs.exists(tmp):
            fs.delete(tmp, False)

    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            data = self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")

    def status(self, path: str) -> tuple[int, int]:
        """(length, modification time in ms) of a file or folder."""
        fs, p = self._fs(path)
        st = fs.getFileStatus(p)
        return int(st.getLen()), int(st.getModificationTime())

    def delete_tree(self, path: str) -> None:
        """Remove a folder this package created itself (abandoned versions)."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)
