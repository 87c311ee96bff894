"""Tests for the size of the text batches passed to Python workers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liftframe.llm.batches import BATCH_BYTES_CONF, map_text_batches


@pytest.mark.parametrize("setting, most_rows", [(None, range(1, 50)), ("32m", [200])])
def test_batches_are_small_unless_session_overrides_limit(spark, setting, most_rows):
    docs = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    spark.conf.unset(BATCH_BYTES_CONF)
    if setting:
        spark.conf.set(BATCH_BYTES_CONF, setting)
    try:
        batch_size = map_text_batches(
            lambda texts: [len(texts)] * len(texts), "int", slice_bytes=2**30
        )
        assert (
            docs.select(batch_size.alias("rows")).agg(F.max("rows")).first()[0]
            in most_rows
        )
    finally:
        spark.conf.unset(BATCH_BYTES_CONF)
