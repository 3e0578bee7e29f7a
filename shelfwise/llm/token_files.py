"""Document lengths in flat files of token ids, which have no index.

Files are read in blocks. A vectorised search finds the end-of-document ids of
each block. A prefix scan over the blocks of a file then tells how many documents
ended before a block and where the last one did, so documents may span blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import Workspace

BLOCK_BYTES = 16 << 20


def document_lengths(spark: SparkSession, folder: str, end_id: int, token_type: str = "<u2",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of the files in ``folder``: file, number in the file, first token, token count.

    The count leaves out the end id. ``ended`` is false for tokens after a file's
    last end id. Two end ids in a row enclose an empty document. Empty files have
    none, and bytes after the last whole token are ignored. Tasks open the files
    with pyarrow, so any store that it knows will do.
    """
    kind = np.dtype(token_type)
    width, step = kind.itemsize, block_bytes // kind.itemsize
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0"))
    blocks = files.select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1,
                                                                 F.lit(step).cast("long"))).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem, LocalFileSystem

        for batch in batches:
            for file, tokens, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, path = ((LocalFileSystem(), file[5:]) if file.startswith("file:") else FileSystem.from_uri(file))
                with store.open_input_file(path) as source:
                    data = source.read_at(min(step, tokens - block) * width, block * width)
                ends = np.flatnonzero(np.frombuffer(data, kind) == end_id) + block
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([tokens]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "tokens", "block", "ends"])

    found = Workspace(spark, "token-files").save(
        blocks.repartition("file", "block").mapInArrow(run, "file string, tokens long, block long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    ended = (found.join(scanned, ["file", "block"])
             .select("file", "earlier", "previous", "ends", F.posexplode("ends").alias("k", "end"))
             .select("file", (F.col("earlier") + F.col("k")).alias("number"),
                     (F.when(F.col("k") == 0, F.col("previous")).otherwise(F.get("ends", F.col("k") - 1)) + 1)
                     .alias("first_token"), "end")
             .select("file", "number", "first_token", (F.col("end") - F.col("first_token")).alias("n_tokens"),
                     F.lit(True).alias("ended")))
    rest = (found.groupBy("file").agg(F.sum(F.size("ends")).alias("number"), F.max("tokens").alias("tokens"),
                                      (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("first_token"))
            .where("first_token < tokens")
            .select("file", "number", "first_token", (F.col("tokens") - F.col("first_token")).alias("n_tokens"),
                    F.lit(False).alias("ended")))
    return ended.union(rest)
