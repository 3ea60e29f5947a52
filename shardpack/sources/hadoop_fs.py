"""Metadata operations on any Hadoop file system, from the Spark driver.

Run directories are renamed, marked and pointed at through Hadoop's ``FileSystem`` so that
every scheme the cluster can write (hdfs, s3a, abfs, file, ...) works the same way, with the
file system taken from the path itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession

#: Operations that are under way at the same time when many paths need the same one.
THREADS = 16


def for_each(work: Callable, items: Iterable) -> list:
    """The results of ``work`` for each item, in order, several at a time; the first failure is raised."""
    with ThreadPoolExecutor(THREADS) as pool:
        return list(pool.map(work, items))


@dataclass(frozen=True)
class Entry:
    name: str
    path: str
    is_dir: bool
    length: int


class HadoopFS:
    """A thin handle on the Hadoop file system that serves ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._gateway = sc._gateway
        self._conf = sc._jsc.hadoopConfiguration()
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._Path(path)

    def qualify(self, path: str) -> str:
        return self.fs.makeQualified(self._p(path)).toString()

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._p(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and bool(self.fs.getFileStatus(self._p(path)).isDirectory())

    def list(self, path: str) -> list[Entry]:
        """Direct children of a directory (empty if it does not exist)."""
        if not self.exists(path):
            return []
        out = []
        for st in self.fs.listStatus(self._p(path)):
            p = st.getPath()
            out.append(Entry(p.getName(), p.toString(), bool(st.isDirectory()), int(st.getLen())))
        return sorted(out, key=lambda e: e.name.encode("utf-8"))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self._p(src), self._p(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def write_bytes(self, path: str, data: bytes) -> None:
        """Create a new file holding ``data``; fails if it exists."""
        out = self.fs.create(self._p(path), False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def read_bytes(self, path: str) -> bytes | None:
        if not self.exists(path):
            return None
        stream = self.fs.open(self._p(path))
        try:
            return bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()

    def read_start(self, path: str, most: int) -> bytes:
        """The first bytes of a file, at most ``most``."""
        size = min(most, int(self.fs.getFileStatus(self._p(path)).getLen()))
        stream = self.fs.open(self._p(path))
        try:
            return bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, size))
        finally:
            stream.close()

    def replace_file(self, src: str, dst: str) -> None:
        """Atomically move ``src`` onto ``dst``, replacing ``dst`` if it exists."""
        jvm = self._jvm
        ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), self._conf)
        opts = self._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(self._p(src), self._p(dst), opts)

    def delete(self, path: str, recursive: bool = False) -> bool:
        return bool(self.fs.delete(self._p(path), recursive))

    def total_size(self, path: str) -> int:
        return int(self.fs.getContentSummary(self._p(path)).getLength())
