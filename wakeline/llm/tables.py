"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources import files
from wakeline.sources.tables import Table

# The typical size of a Parquet row group, which is the smallest unit a task can read.
SPLIT_BYTES = 2**27

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def read_repartitioned(table: Table, spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full table, repartitioning by its id column if there are too few input splits to use every core."""
    df = table.read(spark, data_dir)
    cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) >= cores
        or files.get_size_bytes(spark, table.parquet_path(data_dir))
        >= cores * SPLIT_BYTES
    ):
        return df
    return df.repartition(cores, df.columns[0])
