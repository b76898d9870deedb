"""Column expressions for document rows, and helpers to join results from narrow tables back to the documents."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

ROW_KEY = "row_key"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text in an Arrow array as UTF-8 bytes. On bytes, `split`, `strip` and `lower` are ASCII-only."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in an array lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]


def row_key() -> Column:
    """Return a null-safe join key that sorts by `doc_id` and uses a text hash to distinguish null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_documents(documents: DataFrame, key: Column | None = None) -> DataFrame:
    """Pack each row into `ROW_KEY` and a `document` struct to avoid name collisions with intermediate columns."""
    return documents.select(
        (row_key() if key is None else key).alias(ROW_KEY),
        struct("*").alias("document"),
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the first row per key. Spark also applies the limit before the shuffle, which reduces skew from hot keys."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def join_documents(
    documents: DataFrame, selected: DataFrame, key: Column | None = None
) -> DataFrame:
    """Join each `selected` row to its `document` on `ROW_KEY`. If documents share a key, an arbitrary one is used."""
    # Matching the key types exactly lets the join reuse the window's shuffle of the texts.
    key = (row_key() if key is None else key).cast(selected.schema[ROW_KEY].dataType)
    return deduplicate_by_key(
        pack_documents(documents, key), ROW_KEY, col(ROW_KEY)
    ).join(selected, ROW_KEY)
