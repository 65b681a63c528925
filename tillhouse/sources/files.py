"""File operations used by the jobs, for any file system that Spark supports."""

from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int


class Files:
    """Wrapper around the Hadoop FileSystem API. Accepts any Spark path: local, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("fs.Path")

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _codec(self, path: str):
        return self._hadoop("io.compress.CompressionCodecFactory")(self._conf).getCodec(
            self._path(path)
        )

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def list(self, path: str) -> list[FileInfo]:
        """List a single file or the files in a flat directory, sorted by name, skipping those Spark treats as hidden."""
        fs, hadoop_path = self._locate(path)
        files = []
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
            file = FileInfo(status.getPath().toString(), status.getLen())
            if file.path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                raise IsADirectoryError(
                    f"{path} should hold only files, but {file.path} is a folder"
                )
            files.append(file)
        return sorted(files)

    def is_compressed(self, path: str) -> bool:
        return self._codec(path) is not None

    def read(self, path: str, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of any file, after decompression."""
        fs, hadoop_path = self._locate(path)
        codec = self._codec(path)
        raw_stream = fs.open(hadoop_path)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )

    def write(self, path: str, text: str) -> None:
        """Write a small file atomically."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        fs, hadoop_path = self._locate(staging_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        self.rename(staging_path, path, overwrite=True)

    def rename(self, source: str, target: str, *, overwrite: bool = False) -> None:
        """Rename a file or directory. Only files can be overwritten."""
        fs, hadoop_path = self._locate(target)
        if not fs.exists(hadoop_path):
            if not fs.rename(self._path(source), hadoop_path):
                raise OSError(f"Could not rename {source} to {target}")
        elif overwrite:
            rename_enum = self._hadoop("fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop("fs.FileContext").getFileContext(
                fs.getUri(), self._conf
            )
            file_context.rename(self._path(source), hadoop_path, options)
        else:
            raise FileExistsError(target)

    def hadoop_temporary_folder(self) -> str:
        """Return the fully qualified path of ``hadoop.tmp.dir`` on the default file system."""
        fs, hadoop_path = self._locate(self._conf.get("hadoop.tmp.dir"))
        return fs.makeQualified(hadoop_path).toString()

    def make_temporary_folder(self, parent_dir: str) -> "TemporaryFolder":
        return TemporaryFolder(self, parent_dir)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted when its ``with`` block ends or otherwise on application exit."""

    def __init__(self, files: Files, parent_dir: str):
        self.path = f"{parent_dir}/_tillhouse-{uuid4().hex}"
        self._system, self._location = files._locate(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
