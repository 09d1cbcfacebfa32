"""Counting the tokens of each document in flat token files.

Such a file holds nothing but token ids of fixed width, documents being set apart by an end-of-document id; no index
says where they begin. Files are cut into blocks, each block is searched for the id as one array, and documents that
run across blocks are stitched by a prefix scan: every block needs to know only where the last document before it
began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

BLOCK_TOKENS = 1 << 20


def write_token_files(tokens: DataFrame, path: str, separator: int, token_ids: str = "token_ids", width: int = 2) -> None:
    """Write flat token files: each row's ids, as packed by ``bpe.encode`` with the same ``width``, then ``separator``.

    A null row is an empty document.
    """
    # the text writer puts its line separator after each value; here both are plain bytes
    end = separator.to_bytes(width, "little").decode("latin-1")
    rows = tokens.select(F.coalesce(F.col(token_ids).cast("string"), F.lit("")).alias("value"))
    rows.write.option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the files under ``path``: ``file``, ``start``, ``n_tokens``, ``closed``.

    ``start`` is the position of the document's first token in its file; the separator isn't counted. Tokens after
    a file's last separator form a document that isn't ``closed``. Two separators in a row enclose an empty
    document; an empty file has none. A file may hold up to 2 GB, Spark's limit for one value, and its size must
    be a multiple of ``width``.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    at = F.explode(F.sequence(F.lit(0), ((F.col("length") - 1) / (block * width)).cast("int"))).alias("block")
    blocks = files.select("path", "content", at).select("path", "block", F.substring("content", F.col("block") * (block * width) + 1, F.lit(block * width)).alias("bytes"))
    schema = StructType([StructField("path", StringType()), StructField("block", LongType()), StructField("end", LongType()), StructField("separators", ArrayType(LongType()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, number, value in zip(*(batch.column(c) for c in ("path", "block", "bytes")), strict=True):
                ids = np.frombuffer(value.as_buffer(), f"<u{width}")
                first = number.as_py() * block
                found = first + np.flatnonzero(ids == separator)
                yield pa.RecordBatch.from_pylist([{"path": path.as_py(), "block": number.as_py(), "end": first + len(ids), "separators": found}], schema=pa.schema([("path", pa.string()), ("block", pa.int64()), ("end", pa.int64()), ("separators", pa.list_(pa.int64()))]))

    order = Window.partitionBy("path").orderBy("block")
    after = F.element_at("separators", -1) + 1
    searched = blocks.mapInArrow(search, schema).withColumn("after", F.when(F.size("separators") > 0, after))
    # where the document begins that is still open when a block starts
    opened = F.coalesce(F.last("after", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stitched = searched.withColumn("opened", opened).withColumn("is_last", F.lead("block").over(order).isNull())
    document = lambda start, end, closed: F.struct(start.alias("start"), (end - start).alias("n_tokens"), F.lit(closed).alias("closed"))
    closed = F.transform("separators", lambda s, i: document(F.when(i == 0, F.col("opened")).otherwise(F.get("separators", F.greatest(i - 1, F.lit(0))) + 1), s, True))
    rest = F.coalesce("after", "opened")
    last = F.when(F.col("is_last") & (rest < F.col("end")), F.array(document(rest, F.col("end"), False))).otherwise(F.array())
    return stitched.select(F.element_at(F.split("path", "/"), -1).alias("file"), F.explode(F.concat(closed, last)).alias("d")).select("file", "d.*")
