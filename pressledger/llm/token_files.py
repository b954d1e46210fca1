"""Token ids of documents as Parquet files that can be read in part.

Every file holds a contiguous run of documents in the requested order. Token
lists are dictionary-encoded (a vocabulary fits one dictionary page, so an id
costs two bytes), document keys and lengths are delta-encoded, row groups and
pages have a fixed size, and Parquet's page indexes let a reader fetch the
tokens of a few documents, or only the lengths, without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pressledger.llm.spans import text_slices
from pressledger.llm.tables import read_table, scratch_path
from pressledger.llm.tokens import default_tokenizer, segment_ids

END_ID = 0
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
# Text whose distinct words are looked up together.
ENCODED_AT_ONCE = 2 << 20

PARQUET_OPTIONS = {
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "compression": "zstd",
}


def encode_texts(tokenizer: str, end_id: int):
    """A column function from text to token ids, ``end_id`` last; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = segment_ids(tokenizer)
        for batch in batches:
            values, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for data, bounds in text_slices(batch, ENCODED_AT_ONCE, len(batch)):
                ids, size = known.of_slice(data, bounds)
                values.append(np.insert(ids.view(np.int32), np.cumsum(size), end_id))
                sizes.append(size + 1)
            bounds = np.cumsum(np.concatenate(sizes)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(values)))

    return encode


@F.arrow_udf(LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    bounds = tokens.offsets.to_numpy()
    data = memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64())


def write_token_files(docs: DataFrame, path: str, order: list[str], tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` and write ``order`` columns and ``tokens`` below ``path``, sorted by ``order``.

    Texts are dealt into ranges before they are encoded, so every text is
    encoded once. Rows that are equal in ``order`` stay together in any order.
    """
    ranged = docs.select(*order, "text").repartitionByRange(*order).sortWithinPartitions(*order)
    tokens = encode_texts(tokenizer, end_id)("text")
    ranged.select(*order, tokens.alias("tokens")).write.options(**PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of token files with ``n_tokens``, and where each stands: ``_file`` and the ids before that file."""
    files = spark.read.schema(schema).parquet(path)
    rows = files.select("*", F.size("tokens").cast("bigint").alias("n_tokens"), F.col("_metadata.file_name").alias("_file"))
    before, offsets = 0, [("", 0)]
    totals = rows.groupBy("_file").agg(F.sum("n_tokens")).collect()
    for name, total in sorted(map(tuple, totals), key=lambda file: (int(file[0].split("-")[1]), file[0])):
        offsets.append((name, before))
        before += total
    return rows.join(F.broadcast(spark.createDataFrame(offsets, "_file string, _before bigint")), "_file")


def with_starts(rows: DataFrame, order: list[str]) -> DataFrame:
    """Replace the file columns of ``read_token_files`` by ``start``: the ids of all documents before each."""
    earlier = Window.partitionBy("_file").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("start", F.col("_before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).drop("_file", "_before")


def encode_in_stored_order(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files in the order in which ``docs`` lies in its own files, and return their rows.

    ``place`` (file and row) keeps that order; rows that aren't read from files
    take the order of their partitions. Returns ``place``, ``doc_id``,
    ``start``, ``n_tokens`` and ``tokens``.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.input_file_name().alias("_name"), F.monotonically_increasing_id().alias("_row"))
    if docs.inputFiles():
        rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("_name"), F.col("_metadata.row_index").alias("_row"))
    # files are numbered in their names, with five digits or more
    part = F.regexp_extract("_name", r"^part-(\d+)", 1).try_cast("bigint").alias("_part")
    placed = rows.select("doc_id", "text", F.struct(part, "_name", "_row").alias("place"))
    path = scratch_path(spark, "token-files")
    write_token_files(placed, path, ["place", "doc_id"], tokenizer)
    found = read_token_files(spark, path, "place struct<_part:bigint,_name:string,_row:bigint>, doc_id bigint, tokens array<int>")
    starts = with_starts(found.select("place", "n_tokens", "_file", "_before"), ["place"]).select("place", "start")
    return found.select("place", "doc_id", "n_tokens", "tokens").join(starts, "place").select("place", "doc_id", "start", "n_tokens", "tokens")


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and return, from the files, where each document's ids lie.

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it, by ``doc_id``), ``n_tokens`` with the end id, and ``ids_crc32``. A null
    or empty text has the end id alone; an empty table gives no rows.
    """
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, ["doc_id"], default_tokenizer())
    rows = read_token_files(spark, path, "doc_id bigint, tokens array<int>")
    index = rows.select("doc_id", "n_tokens", ids_crc32("tokens").alias("ids_crc32"), "_file", "_before")
    return with_starts(index, ["doc_id"]).select("doc_id", "start", "n_tokens", "ids_crc32")
