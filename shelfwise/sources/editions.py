"""Tables that belong together, published in one step.

A job writes all its tables into a new edition, a folder of its own. When the last one
is complete, an empty marker file with the edition's name makes it the current
one. Creating a file is a single step on every store, so readers find
either all tables of the earlier edition or all of the new one, and a job that
stops on the way leaves the earlier one as it was. Readers of an earlier edition are not disturbed
either: editions stay until their owner deletes them, see :func:`superseded`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKERS = "_published"


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _published(spark: SparkSession, out: str) -> list[str]:
    """Names of all editions published under ``out``, the current one last."""
    markers, files = hadoop_path(spark, f"{out.rstrip('/')}/{MARKERS}")
    return sorted(status.getPath().getName() for status in files.listStatus(markers)) if files.exists(markers) else []


def current(spark: SparkSession, out: str) -> str:
    """Folder of the current edition under ``out``."""
    names = _published(spark, out)
    if not names:
        raise FileNotFoundError(f"nothing is published under {out}")
    return f"{out.rstrip('/')}/{names[-1]}"


def superseded(spark: SparkSession, out: str) -> list[str]:
    """Folders of the earlier editions, which may be deleted once nobody reads them."""
    return [f"{out.rstrip('/')}/{name}" for name in _published(spark, out)[:-1]]


class Edition:
    """A new edition: write its tables into ``folder`` within a ``with`` block.

    The end of the block publishes it. If the block fails, what it wrote is deleted."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out.rstrip("/")
        number = int(_published(spark, out)[-1].split("-")[0]) + 1 if _published(spark, out) else 1
        self.name = f"{number:08}-{uuid.uuid4().hex[:12]}"
        self.folder = f"{self.out}/{self.name}"

    def __enter__(self) -> Edition:
        return self

    def __exit__(self, kind: type | None, *_: object) -> None:
        if kind is None:
            marker, files = hadoop_path(self.spark, f"{self.out}/{MARKERS}/{self.name}")
            files.create(marker, False).close()
        else:
            own, files = hadoop_path(self.spark, self.folder)
            files.delete(own, True)
