"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one would change the tokens at their edges. Here the
whole text is encoded once, and every token is given to the section in which
its first character lies. A token that crosses a boundary is thus counted
once, for the section where it starts, and a document's counts add up to its
length in tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.llm.tables import read_table
from pressledger.llm.tokens import WordIds, default_tokenizer


def line_starts(text: str) -> np.ndarray:
    """Characters at which the lines of a text start; a line keeps its newline."""
    lengths = np.array([len(line) + 1 for line in text.split("\n")])
    return np.cumsum(lengths) - lengths


def count_by_section(tokenizer: str):
    """A column function from text to its lines' starts and token counts; null for a null text."""

    @F.arrow_udf("struct<starts:array<bigint>,tokens:array<bigint>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_starts = WordIds(tokenizer, starts=True)
        for batch in batches:
            starts, counts = [], []
            for text in batch.to_pylist():
                lines = line_starts(text or "")
                section = np.searchsorted(lines, token_starts.of_text(text or ""), "right") - 1
                starts.append(lines)
                counts.append(np.bincount(section, minlength=len(lines)))
            fields = [pa.array(starts, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.StructArray.from_arrays(fields, ["starts", "tokens"])

    return count


def section_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per line of every text: ``doc_id``, ``section`` (from 0), ``start_char``, ``end_char``, ``n_tokens``.

    ``end_char`` is exclusive and includes the newline. An empty text has one
    empty section; a null text has none. Repeated documents repeat their rows.
    """
    counted = docs.where("text is not null").select(
        "doc_id", F.length("text").cast("bigint").alias("_length"), count_by_section(tokenizer)("text").alias("_lines")
    )
    lines = counted.select("doc_id", "_length", F.posexplode(F.arrays_zip("_lines.starts", "_lines.tokens", F.slice("_lines.starts", 2, F.size("_lines.starts")).alias("ends"))))
    return lines.select(
        "doc_id",
        F.col("pos").cast("bigint").alias("section"),
        F.col("col.starts").alias("start_char"),
        F.coalesce("col.ends", "_length").alias("end_char"),
        F.col("col.tokens").alias("n_tokens"),
    )


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of every stored document."""
    return section_token_counts(read_table(spark, data_dir, "documents"), default_tokenizer())
