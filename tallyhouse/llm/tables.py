"""Access to the corpus tables (``<data_dir>/<name>.parquet``) and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.parsing import repartition_if_small
from tallyhouse.sources.datasets import table_path

# Partitioning keys for tables whose per-row processing cost justifies a repartition.
TEXT_TABLE_KEYS = {"documents": "doc_id", "pages": "page_id"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns, repartitioning small text tables."""
    df = spark.read.parquet(table_path(data_dir, name))
    return (
        repartition_if_small(df, TEXT_TABLE_KEYS[name])
        if name in TEXT_TABLE_KEYS
        else df
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
