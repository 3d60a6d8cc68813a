"""Storage for downloaded files, laid out as ``<root>/<tenant_id>/<folder>/<name>``."""

import re
import uuid
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.arrow import apply_batched_udf, register_pickle_by_value
from tallylake.sources.file_system import Folder
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import SCHEMAS

register_pickle_by_value(__name__)

_TENANT_FOLDER_PATTERN = re.compile(r"-?[0-9]{1,18}")
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.draft")


def list_store(spark: SparkSession, root: str) -> DataFrame:
    """List the files currently in the store, using the ``stored_files`` schema.

    Tenant directories are listed on the executors. Spark's built-in listing would collect all
    paths on the driver and skip empty files and names starting with an underscore or a dot.
    """
    folder = Folder(spark, root)
    schema = StructType.fromDDL(SCHEMAS["stored_files"])
    tenants = pa.array(
        filter(_TENANT_FOLDER_PATTERN.fullmatch, folder.find("*")), pa.string()
    )
    uri = folder.uri()
    arrow_schema = to_arrow_schema(schema)

    def list_tenant_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for tenant in (
            name for batch in batches for name in batch["tenant"].to_pylist()
        ):
            tenant_dir = f"{base_path}/{tenant}/"
            entries = fs.get_file_info(
                FileSelector(tenant_dir, allow_not_found=True, recursive=True)
            )
            files = (
                file
                for file in entries
                if file.is_file and not _TEMP_FILE_PATTERN.fullmatch(file.base_name)
            )
            rows = [
                (int(tenant), f.path.removeprefix(tenant_dir), f.size, f.mtime)
                for f in files
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(arrow_schema))
            )

    tenants_df = spark.createDataFrame(pa.table({"tenant": tenants}))
    parallelism = spark.sparkContext.defaultParallelism
    return materialize(
        tenants_df.repartition(parallelism).mapInArrow(list_tenant_files, schema)
    )


def try_write_file(
    root: str, tenant_id: Column, file_path: Column, content: Column
) -> Column:
    """Write ``content`` to each non-null ``file_path``, returning an error message or null per row.

    Writes are atomic and idempotent, so task retries are safe. Paths come from the source API and
    are validated to prevent path traversal.
    """

    def write_file(tenant: int, path: str | None, body: bytes | None) -> str | None:
        if path is None:
            return None
        segments = path.split("/")
        if len(segments) != 2 or {"", ".", ".."} & set(segments) or "\0" in path:
            return f"unsafe file path: {path!r}"
        fs, base_path = FileSystem.from_uri(root)
        target_dir = f"{base_path}/{tenant}/{segments[0]}"
        temp_path = f"{target_dir}/.{uuid.uuid4().hex}.draft"
        try:
            fs.create_dir(target_dir)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body or b"")
            fs.move(temp_path, f"{target_dir}/{segments[1]}")
        except OSError as error:
            with suppress(OSError):
                fs.delete_file(temp_path)
            return str(error)
        return None

    return apply_batched_udf(write_file, "string", tenant_id, file_path, content)
