"""Test shuffle usage and shuffle file cleanup for the recommendation queries."""

import time
from pathlib import Path
from tallyhouse.session import releasing_shuffles
from tallyhouse.sources.workspace import materialize
from tests.support import settings


def generate_purchases(spark, num_customers):
    key_exprs = ("id div 50 AS customer_key", "id * 7 % 101 AS product_key")
    return materialize(spark.range(0, 50 * num_customers, 1, 2).selectExpr(*key_exprs))


def test_completed_step_releases_shuffle_files(spark):
    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]
    existing_files = list_shuffle_files()
    df = spark.range(100).repartition(3)
    df.collect()
    new_files = list_shuffle_files() - existing_files
    deadline = time.monotonic() + 60
    spark._jvm.System.gc()
    with releasing_shuffles(spark, seconds=0.5):
        del df
        while new_files & list_shuffle_files() and time.monotonic() < deadline:
            time.sleep(0.2)
    assert new_files and not new_files & list_shuffle_files()
