"""Apply a vectorized kernel to a DataFrame of texts in size-bounded slices."""

from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallylake.functions.arrow import register_pickle_by_value

# Kernels use tens of bytes per byte of text and run fastest when their data fits in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256

Kernel = Callable[[pa.RecordBatch], Iterable]


def iter_slices(
    batch: pa.RecordBatch, sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices whose ``sizes`` sum to roughly ``target_size``."""
    cumulative_sizes = np.cumsum(
        sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(cumulative_sizes // target_size, prepend=-1)
    ).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def _to_arrow_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    return make_unique_column_name(df, f"_{name}") if name in existing_names else name


def map_slices(
    df: DataFrame,
    kernel: Kernel,
    result_ddl: str,
    passthrough_columns: Collection[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to ``df`` and return ``passthrough_columns`` followed by its output columns.

    Each call receives a slice with roughly ``slice_bytes`` in its ``text`` column, or one longer
    text, and returns one array per column of the ``result_ddl`` schema. Without passthrough
    columns, these arrays may have any length. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_indices = [
        i
        for i, name in enumerate(df.columns)
        if name in passthrough_columns and name.lower() not in result_schema.names
    ]
    schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *result_schema]
    ).toNullable()
    names = schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(
                batch, pc.binary_length(batch["text"]), slice_bytes
            ):
                results = map(_to_arrow_array, kernel(chunk), arrow_types)
                yield pa.RecordBatch.from_arrays(
                    [*map(chunk.column, passthrough_indices), *results], names
                )

    # mapInArrow would interpret a dot in a column name as struct field access.
    safe_names = (
        name if name.isidentifier() else f"{i}" for i, name in enumerate(df.columns)
    )
    return (
        df.toDF(*safe_names)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(apply_kernel, schema)
    )


register_pickle_by_value(__name__)
