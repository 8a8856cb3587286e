"""Read the tables of a corpus directory with explicit schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string, answer string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``; schema columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{corpus_dir.rstrip('/')}/{name}.parquet"
    )


def identity() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids.

    The key sorts by id, with nulls last.
    """
    return F.expr(
        "struct(doc_id IS NULL AS nameless, doc_id, xxhash64(text) AS text) AS identity"
    )
