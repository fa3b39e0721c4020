"""Spark session setup, checkpointing, and concurrent execution of independent actions."""

import operator
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from threading import Lock
from urllib.parse import urlparse

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHORT_BATCH_BYTES = 2**20

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because the streaming jobs never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per session: the reference count of active `short_batches` contexts and the original setting to restore.
_short_batch_users: dict[SparkSession, tuple[int, str | None]] = {}
_short_batch_lock = Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName("wakeline")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors and survives executor loss.

    It is created under `spark.checkpoint.dir` if needed. That setting is required except in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new temporary path."""
    return output_dir or new_temp_path(spark, "output")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to compute it once and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(
    frame: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Like `materialize`, but write Parquet, which is smaller and supports column pruning and predicate pushdown."""
    spark = frame.sparkSession
    path = new_temp_path(spark, "table")
    frame.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_bucketed(
    frame: DataFrame, num_buckets: int, keys: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Like `materialize_table`, but bucket and sort the output so that grouping by `keys` avoids another shuffle.

    Spark keeps bucketing metadata only in its catalog. The entry is dropped immediately; the files and plan stay valid.
    """
    spark = frame.sparkSession
    table_name = f"wakeline_{uuid.uuid4().hex}"
    # Renaming a column on read drops its table qualifier, which would stop a union from preserving the bucketing.
    aliases = {key: f"{key}_bucketed" for key in keys}
    writer = (
        frame.withColumnsRenamed(aliases)
        .write.bucketBy(num_buckets, *aliases.values())
        .sortBy(*aliases.values(), *sort_by)
    )
    writer.saveAsTable(
        table_name, "parquet", path=new_temp_path(spark, "table"), compression="zstd"
    )
    bucketed_df = spark.table(table_name).toDF(*frame.columns)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about 1 MiB. The last caller to exit restores the original setting.

    Spark fills a whole batch before sending it to a Python worker. With wide rows, such as packed blocks, small
    batches let the JVM and the worker run concurrently and keep their buffers small.
    """
    with _short_batch_lock:
        ref_count, original_value = _short_batch_users.get(spark) or (
            0,
            spark.conf.get(BATCH_BYTES_SETTING, None),
        )
        spark.conf.set(BATCH_BYTES_SETTING, SHORT_BATCH_BYTES)
        _short_batch_users[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _short_batch_lock:
            ref_count, original_value = _short_batch_users.pop(spark)
            if ref_count > 1:
                _short_batch_users[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(BATCH_BYTES_SETTING)
            else:
                spark.conf.set(BATCH_BYTES_SETTING, original_value)


class _PickleByValue:
    """Wrapper that unpickles as its value, using cloudpickle so its classes need not be installed on the workers."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size once per executor. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def map_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Apply a Spark action to each item concurrently, to improve cluster utilization for short jobs.

    Returns the results in input order. After a failure, pending items are cancelled.
    """
    thread_targets = [
        inheritable_thread_target(spark)(partial(action, item)) for item in items
    ]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(operator.call, thread_targets))


def memoize(action: Callable[[], object]) -> Callable[[], object]:
    """Wrap `action` to run on the first call and cache its result. Concurrent callers block until it finishes."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> object:
        with lock:
            return cached_action()

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently."""
    return map_concurrently(spark, operator.call, actions)
