"""Tests for the Parquet compression codec of stored tables."""

from __future__ import annotations

import pytest

from tallyhouse.storage.lake import Lake


@pytest.mark.parametrize(("chosen", "codec"), [(None, "zstd"), ("snappy", "snappy")])
def test_compression_defaults_to_zstd_unless_configured(spark, tmp_path, chosen, codec):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    stored_df = (
        Lake(session, str(tmp_path)).gold_table("numbers").store(session.range(10))
    )
    assert {file.split(".")[-2] for file in stored_df.inputFiles()} == {codec}
