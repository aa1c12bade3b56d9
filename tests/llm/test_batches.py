import pyarrow as pa
import pytest

from hireloom.llm.batches import BATCH_BYTES_CONFIG_KEY, MEBIBYTE, map_texts
from hireloom.session import session_settings
from tests.comparing import values


@pytest.mark.parametrize(("chosen", "rows_at_once"), [(None, 4), ("9m", 10)])
def test_uses_small_batch_size_unless_configured(spark, chosen, rows_at_once):
    def count_rows(texts):
        return pa.array([len(texts)] * len(texts))

    docs = spark.range(20, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: chosen or "1m"}):
        if not chosen:
            spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
        batch_sizes = values(
            docs.select(map_texts("text", lambda: count_rows, "bigint", 64 * MEBIBYTE))
        )
    assert batch_sizes == [rows_at_once] * 20
