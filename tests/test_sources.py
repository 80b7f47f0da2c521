"""Listing, strict footer validation and reading of curated sources."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from invoice_marts.sources import curated
from invoice_marts.sources.footers import footer_reader


def test_a_file_that_cannot_be_opened_is_no_schema_difference(tmp_path):
    (tmp_path / "text.parquet").write_text("not Parquet")
    assert footer_reader()(str(tmp_path / "text.parquet")) == (None, None)
    with pytest.raises(FileNotFoundError):
        footer_reader()(str(tmp_path / "gone.parquet"))
