"""Tests for the byte limit on Arrow batches."""

import pyarrow as pa

from freightlens.llm.batch_size import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    configure_arrow_batch_size,
)


def test_limits_batch_size_without_truncating_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    session, row_bytes = spark.newSession(), 1 << 20
    configure_arrow_batch_size(session)
    texts = session.range(10, 40, numPartitions=1).selectExpr(
        f"rpad(id, {row_bytes}, 'a') AS text"
    )
    batch_sizes = [
        row.size for row in texts.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert (
        sum(batch_sizes) == 30 * row_bytes
        and max(batch_sizes) <= BATCH_BYTES + row_bytes
    )


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
