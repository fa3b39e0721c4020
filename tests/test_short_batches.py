"""Test that wide rows are sent to Python in small Arrow batches and that the session config is restored."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import session_settings
from wakeline.models.examples import sum_over_partitions
from wakeline.session import BATCH_BYTES_SETTING, SHORT_BATCH_BYTES, short_batches


@pytest.fixture
def batch_limits(spark, monkeypatch) -> list[str]:
    """Record the batch size limit in effect each time a `mapInArrow` result is collected."""
    limits, dataframe_cls = [], type(spark.range(0))

    def spy_on(action):
        def wrapper(df):
            if "MapInArrow" in df._jdf.queryExecution().analyzed().toString():
                limits.append(spark.conf.get(BATCH_BYTES_SETTING))
            return action(df)

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(dataframe_cls, name, spy_on(getattr(dataframe_cls, name)))
    return limits


def test_short_batches_apply_until_outermost_context_exits(spark):
    wide_df = spark.range(6, numPartitions=1).selectExpr(
        f"repeat(string(id), {SHORT_BATCH_BYTES}) AS block"
    )
    sizes_df = wide_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    with session_settings(spark, {BATCH_BYTES_SETTING: "32m"}):
        with pytest.raises(KeyError), short_batches(spark):
            with short_batches(spark):
                pass
            assert [row.n for row in sizes_df.collect()] == [1] * 6
            raise KeyError
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_sum_over_partitions_uses_short_batches(spark, batch_limits):
    sums = sum_over_partitions(
        spark.range(100), lambda batches: {0: np.array([sum(map(len, batches))], float)}
    )
    assert sums[0].tolist() == [100] and batch_limits == [str(SHORT_BATCH_BYTES)]
