"""Tests for the size of the Arrow batches that pass texts to Python workers."""

import pyarrow as pa

from tripmart.llm.tables import prepare_texts


def get_max_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs = spark.range(300, numPartitions=1).selectExpr(
        "id AS doc_id", "space(50000) AS text"
    )
    return max(
        prepare_texts(docs).mapInArrow(get_batch_sizes, "size long").collect()
    ).size


def test_arrow_batches_are_small_unless_overridden_by_session_config(spark, set_conf):
    assert get_max_batch_size(spark) < 2**22
    set_conf("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert get_max_batch_size(spark) > 300 * 50_000
