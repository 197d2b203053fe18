"""Run Python code on the executors in batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.sources.workspace import new_scratch_location

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Text uses several times its raw size in memory once it is split into Python objects.
BATCH_BYTES = 4 * 1024 * 1024

_ALIGNMENT = 8

_supplied_applications: set[str] = set()


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId not in _supplied_applications:
        archive = new_scratch_location(spark) / "tallyhouse-workers.zip"
        archive.write(_zip_package(Path(__file__).parents[1]))
        sc.addPyFile(str(archive))
        _supplied_applications.add(sc.applicationId)


def with_python_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    output_ddl: str,
    init_fn: Callable[[], Callable[..., tuple]],
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed in Python from ``input_cols``.

    Only the input columns leave the JVM. ``init_fn`` runs once per task, e.g. to load a model, and
    returns a function that maps one row's inputs to its output values.
    """

    def init_batch_fn() -> Callable[..., list[tuple]]:
        row_fn = init_fn()
        return lambda *arrays: list(
            map(row_fn, *(array.to_pylist() for array in arrays))
        )

    return with_python_columns_batched(df, input_cols, output_ddl, init_batch_fn)


def with_python_columns_batched(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    output_ddl: str,
    init_fn: Callable[[], Callable[..., list[tuple]]],
) -> DataFrame:
    """Like ``with_python_columns``, but the function maps a batch's Arrow arrays to output rows."""
    configure_executors(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = init_fn()
        for batch in batches:
            yield pa.array(batch_fn(*batch.flatten()), arrow_type)

    return with_struct_fields(df, compute_columns(struct(*input_cols)), schema.names)


def distribute_arrays(
    spark: SparkSession, arrays: Sequence[np.ndarray]
) -> Callable[[], list[np.ndarray]]:
    """Ship 1-D arrays to the executors as a file and return a function that memory-maps them.

    Unlike a broadcast, this uses no heap memory, and all workers on an executor share one copy.
    """
    name = f"arrays-{uuid.uuid4().hex}"
    layout = []
    offset = 0
    location = new_scratch_location(spark) / name
    with location.created() as file:
        for array in arrays:
            layout.append((array.dtype, len(array), offset))
            raw_bytes = np.ascontiguousarray(array).view(np.uint8)
            for start in range(0, len(raw_bytes), BATCH_BYTES):
                file.write(raw_bytes[start : start + BATCH_BYTES].tobytes())
            padding = -len(raw_bytes) % _ALIGNMENT
            file.write(bytes(padding))
            offset += len(raw_bytes) + padding
    spark.sparkContext.addFile(str(location))

    def mmap_arrays() -> list[np.ndarray]:
        buffer = np.memmap(SparkFiles.get(name), mode="r")
        return [np.frombuffer(buffer, *array_spec) for array_spec in layout]

    return mmap_arrays


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
