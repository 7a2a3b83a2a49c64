"""Token counts of documents without tokenizing them one by one.

A byte-level BPE tokenizer first cuts a text into pre-tokens, and no piece crosses a cut.  A space
between two visible characters always starts a pre-token, so the strings between such spaces can be
counted on their own.  Each task counts the pieces of every distinct string once, joins these
counts to the string frequencies of each document and sums them.  The join stays inside the task:
moving the (document, string) pairs through a shuffle would cost several times the input.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pieces import PieceCounts

# A space that starts no pre-token: white space stands before it, and white space or nothing after it.
_INNER = re.compile(r" (?<=\s )(?!\S)")
# A space between two characters that are no white space.
_CUT = re.compile(r" (?<=\S )(?=\S)")


def count_text(text: str, heads: PieceCounts, pieces: PieceCounts) -> int:
    """Tokens of one text.

    ``pieces`` counts strings that follow a space (its prefix), ``heads`` the string at the start.
    """
    first, *rest = _CUT.split(text) if _INNER.search(text) else text.split(" ")
    frequencies = Counter(rest)
    return heads[first] + sum([n * pieces[s] for s, n in frequencies.items()])


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id",
                 limit: int = 512) -> DataFrame:
    """Per row of ``docs``: its id, UTF-8 bytes, tokens, and whether these exceed ``limit``.

    Null and empty texts have no bytes and no tokens.  Repeated rows and ids are counted row by row;
    other columns are ignored.  The tokenizer file must be readable at ``tokenizer_path`` on every
    executor.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, pieces = PieceCounts(tokenizer_path), PieceCounts(tokenizer_path, prefix=" ")
        for batch in batches:
            n = []
            for text in batch.column(1):
                n.append(count_text(text.as_py() or "", heads, pieces))
                pieces.make_room()
                heads.make_room()
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(n, pa.int64())],
                                  names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
                .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                        (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and which exceed 512 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
