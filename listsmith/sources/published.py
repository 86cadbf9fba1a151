"""Tables that one job writes and later ones read.

A published table is found again by its name, its settings and the state of the data it was made from, so a job never
reads results of older data. Entries last as long as the Spark application.
"""

from __future__ import annotations

from collections.abc import Hashable
from uuid import uuid4

from pyspark.sql import SparkSession

from listsmith.session import checkpoint_dir
from listsmith.sources.tables import Tables

_PATHS: dict[tuple, str] = {}


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4()}"


def data_version(t: Tables) -> tuple:
    """Name, time of change, size and number of files of everything in the data folder."""
    folder = t.spark._jvm.org.apache.hadoop.fs.Path(t.data_dir)
    files = folder.getFileSystem(t.spark._jsc.hadoopConfiguration())
    sizes = [(f, files.getContentSummary(f.getPath())) for f in files.listStatus(folder)]
    return tuple((f.getPath().toString(), f.getModificationTime(), s.getLength(), s.getFileCount()) for f, s in sizes)


def _key(t: Tables, name: str, settings: Hashable) -> tuple:
    return t.spark.sparkContext.applicationId, name, settings, data_version(t)


def publish(t: Tables, name: str, settings: Hashable, path: str, overwritten: bool = False) -> None:
    """Let later jobs find the table at ``path``. If it has ``overwritten`` others there, they are found no longer."""
    if overwritten:
        for key in [k for k, old in _PATHS.items() if old == path]:
            del _PATHS[key]
    _PATHS[_key(t, name, settings)] = path


def published(t: Tables, name: str, settings: Hashable) -> str | None:
    """Path of the newest table of this name made from the same data and settings."""
    return _PATHS.get(_key(t, name, settings))
