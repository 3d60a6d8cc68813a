"""The resource catalog, which defines the collections to extract and their page sizes.

The catalog is a small config table. After a size check it is embedded in the query plan as a
literal, which avoids a shuffle join on the low-cardinality resource name.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Page size used when the catalog has no positive limit.
DEFAULT_PAGE_LIMIT = 2000
MAX_RESOURCES = 10_000


def _settings_by_resource(catalog: DataFrame) -> Column:
    entries = catalog.head(MAX_RESOURCES + 1)
    if len(entries) > MAX_RESOURCES:
        raise ValueError(f"a catalog may list at most {MAX_RESOURCES} resources")
    settings = {
        entry.resource: {
            "api_path": entry.api_path,
            "page_limit": (
                entry.page_limit if (entry.page_limit or 0) > 0 else DEFAULT_PAGE_LIMIT
            ),
        }
        for entry in entries
    }
    schema = "map<string, struct<api_path string, page_limit int>>"
    return F.from_json(F.lit(json.dumps(settings)), schema)


def filter_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose resource is in the catalog, adding its ``api_path`` and ``page_limit``."""
    enriched = df.withColumn(
        "settings", _settings_by_resource(catalog)[F.col("resource")]
    )
    return enriched.filter("settings IS NOT NULL").selectExpr(
        "* EXCEPT (settings)", "settings.*"
    )


def api_path(catalog: DataFrame, resource: str) -> str:
    """Return the API endpoint path for a resource."""
    entry = catalog.filter(F.col("resource") == resource).first()
    if entry is None:
        raise ValueError(f"the catalog lacks the resource {resource}")
    return entry.api_path


def explode_by_resource(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode each row into one row per ``resource`` in the catalog."""
    return df.withColumn(
        "resource", F.explode(F.map_keys(_settings_by_resource(catalog)))
    )
