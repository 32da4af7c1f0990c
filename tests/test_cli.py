"""Test that the query documentation matches the query catalog."""

import re
from pathlib import Path

import pytest
from payrel.plans.report import SECTIONS
from payrel.queries.catalog import QUERIES
from tests.support import parse_timestamp


def test_docs_list_every_query():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE) == list(QUERIES)
