"""Shared storage for written intermediate tables and memory-mapped arrays.

Everything lives below the folder ``spark.checkpoint.dir`` names, which the
driver and all executors share. A folder made here goes when the session ends.
"""

from __future__ import annotations

import mmap
import re
import shutil
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from matchday.session import ensure_checkpoint_dir


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, empty shared folder as a full URI; it is deleted when the session's JVM ends."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return files.makeQualified(path).toString()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back, which cuts its lineage.

    A lost executor then costs a re-read, and later steps read only the columns they use.
    """
    folder = f"{scratch_folder(df.sparkSession, name)}/table"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a shared URI and the path in it, for use inside tasks."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array's bytes under its final name in one step, so that a retried task does no harm."""
    files, path = file_system(folder)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data)
    files.move(part, f"{path}/{name}")


@lru_cache(maxsize=4096)
def mapped_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """A read-only memory map of a saved array.

    Files of a mounted store are mapped in place. From other stores the file is copied to an
    unnamed temporary file, whose space is freed when the worker ends.
    """
    files, path = file_system(f"{folder}/{name}")
    if isinstance(files, arrow_fs.LocalFileSystem):
        handle = open(path, "rb")
    else:
        handle = tempfile.TemporaryFile()
        with files.open_input_stream(path) as source:
            shutil.copyfileobj(source, handle, 1 << 20)
        handle.flush()
    with handle:
        handle.seek(0, 2)
        if not handle.tell():
            return np.empty(0, dtype)
        return np.frombuffer(mmap.mmap(handle.fileno(), 0, access=mmap.ACCESS_READ), dtype)
