"""File-system steps that Spark's readers and writers do not cover.

They go through Hadoop's FileSystem API, the same one Spark's own writers
use, so any store the cluster is configured for (HDFS, object stores, local
disk) works with the same credentials and settings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFiles:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_file(self, path: str) -> bool:
        fs = self._fs(path)
        p = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file, replacing an earlier one."""
        out = self._fs(path).create(self._path(path), True)
        out.write(bytearray(text, "utf-8"))
        out.close()

    def read_text(self, path: str) -> str:
        """The content of a small file; empty if there is none."""
        if not self.is_file(path):
            return ""
        stream = self._fs(path).open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def replace(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, replacing an existing ``target`` in one step."""
        jvm = self._jvm
        target_path = self._path(target)
        self.mkdirs(target_path.getParent().toString())
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target_path.toUri(), self._conf)
        options = self._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context.rename(self._path(source), target_path, options)

    def remove_own_folder(self, path: str) -> None:
        """Delete a folder this process created earlier in the same run."""
        fs = self._fs(path)
        p = self._path(path)
        if fs.exists(p):
            fs.delete(p, True)
