"""Running a function over every text of a DataFrame, and tables kept between the steps of a job."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwise.llm.words import slices
from shelfwise.session import checkpoint_dir

Columns = dict[str, object]


def arrow_type(kind: object) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def per_document(docs: DataFrame, columns: str, start: Callable[[], Callable[[pa.Array], Columns]],
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the ``columns`` (DDL) computed from its whole text.

    ``start()`` runs once per task and returns the function that takes an Arrow
    array of texts, about a megabyte at a time, and returns the columns' values.
    Only the id and the text are read, so other columns of ``docs`` may have any name.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([StructField(id_col, source.schema["id"].dataType), *StructType.fromDDL(columns)])
    names = schema.names[1:]
    kinds = [arrow_type(f.dataType) for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for low, high in slices(texts):
                found = work(texts.slice(low, high - low))
                arrays = [pa.array(found[name], kind) for name, kind in zip(names, kinds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([ids.slice(low, high - low).cast(kinds[0]), *arrays],
                                                 names=[id_col, *names])

    return source.mapInArrow(run, schema)


def keep_documents(docs: DataFrame, start: Callable[[], Callable[[pa.Array], object]],
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose text the function from ``start()`` gives true."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = start()
        for batch in batches:
            for low, high in slices(batch.column(at)):
                part = batch.slice(low, high - low)
                yield part.filter(pa.array(keep(part.column(at)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def rewrite_documents(docs: DataFrame, start: Callable[[], Callable[[pa.Array], list[str | None]]],
                      text_col: str = "text") -> DataFrame:
    """``docs`` with every text replaced by what the function from ``start()`` makes of it."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rewrite = start()
        for batch in batches:
            for low, high in slices(batch.column(at)):
                part = batch.slice(low, high - low)
                yield part.set_column(at, text_col, pa.array(rewrite(part.column(at)), part.column(at).type))

    return docs.mapInArrow(run, docs.schema)


def consecutive(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[list[tuple]]:
    """Consecutive rows with the same first column, without it, at most so many at a time."""
    key, held = None, []
    for batch in batches:
        for now, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held and (now != key or len(held) == most):
                yield held
                held = []
            key = now
            held.append(tuple(row))
    if held:
        yield held


class Workspace:
    """Tables written between the steps of one run, in the cluster's shared checkpoint folder.

    A written table cuts the lineage: a lost executor costs the tasks that read
    it, not the steps before. The session deletes the folder when it ends, since
    results may read from it until then.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/shelfwise-work/{job}-{uuid.uuid4().hex}"
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(path)
        files.deleteOnExit(path)
        self._files, self._count = files, 0

    def save(self, frame: DataFrame) -> DataFrame:
        """The same rows, read from a table written now."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, saved: DataFrame) -> None:
        """Deletes a table of this workspace that no later step reads."""
        for file in {f.rsplit("/", 1)[0] for f in saved.inputFiles()}:
            if "/shelfwise-work/" in file and self.folder.rsplit("/", 1)[1] in file:
                self._files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(file), True)
