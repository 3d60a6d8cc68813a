"""Tests that the query guide documents the actual output schema of each named query."""

import re
from pathlib import Path

import pytest

from tallylake.queries.index import get_named_queries

GUIDE = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = {
    name: " ".join(columns.split())
    for name, columns in re.findall(
        r"^### (\w+)$.*?^Columns: `(.*?)`", GUIDE, re.M | re.S
    )
}


def test_every_query_is_documented():
    assert DOCUMENTED_COLUMNS.keys() == get_named_queries().keys()


@pytest.mark.parametrize("name", DOCUMENTED_COLUMNS)
def test_output_schema_matches_guide_for_all_inputs(folder, name, result):
    assert result.schema.metadata[b"columns"].decode() == DOCUMENTED_COLUMNS[name]
