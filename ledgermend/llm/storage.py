"""Intermediate tables and model files in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.session import checkpoint_dir, output_path


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    This cuts the lineage and fixes the rows: a lost executor costs no earlier stage. Spark removes
    the files with the last reference if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return output_path(spark, f"{name}-{uuid.uuid4().hex}")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made different from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def create_file(uri: str) -> pa.NativeFile:
    """Open a new shared file for writing. Attempts of a task must use names of their own."""
    system, path = _locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a shared file for reads of byte ranges."""
    system, path = _locate(uri)
    return system.open_input_file(path)


def map_file(uri: str) -> pa.Buffer:
    """The bytes of a shared file: memory-mapped where the folder is mounted, else read."""
    system, path = _locate(uri)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with system.open_input_file(path) as file:
        return file.read_buffer()


BROADCAST_ROWS = 100_000


def join_lookup(rows: DataFrame, lookup: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join a lookup table of narrow rows, broadcast if counting shows at most ``BROADCAST_ROWS`` of them.

    A larger one is joined by shuffle, where adaptive execution splits hot keys.
    """
    small = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(lookup) if small else lookup, on, how)
