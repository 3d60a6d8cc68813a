"""Running a small Python function on executors, one Arrow batch at a time."""

import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Parsed JSON takes many times the memory of its text, so a batch is worked through in slices.
SLICE_BYTES = 1 << 18


def register_pickle_by_value(*module_names: str) -> None:
    """Send these modules' code inside each task, so executors need not install the package."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def apply_batched_udf(
    function: Callable, returns: str, *columns: Column | str
) -> Column:
    """The column of ``function`` applied to each row's values of ``columns``.

    The result is marked non-deterministic although it is not. That keeps the optimizer from
    copying the call into every filter on its result, which would parse each text again.
    """
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slice(arrays: list[pa.Array]) -> pa.Array:
        results = list(map(function, *(array.to_pylist() for array in arrays)))
        try:
            return pa.array(results, arrow_type)
        except UnicodeEncodeError:
            return pa.array(_escape_lone_surrogates(results), arrow_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        rows = max(len(arrays[0]), 1)
        step = 1 + rows * SLICE_BYTES // (1 + sum(array.nbytes for array in arrays))
        slices = (
            [array[at : at + step] for array in arrays] for at in range(0, rows, step)
        )
        return pa.concat_arrays([*map(apply_to_slice, slices)])

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type).asNondeterministic()(*columns)


def _escape_lone_surrogates(value: Any) -> Any:
    """JSON may hold half a surrogate pair, which UTF-8 cannot; keep it as its escape."""
    if isinstance(value, str):
        return value.encode("utf-8", "backslashreplace").decode()
    if isinstance(value, (list, tuple)):
        return type(value)(map(_escape_lone_surrogates, value))
    return value


register_pickle_by_value(__name__)
