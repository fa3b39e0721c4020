"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

Each document's global offset is a prefix sum computed in two passes. The first tokenizes each partition and
assigns zero-based local offsets. The second adds the token count of all preceding partitions. Tokens are never
shuffled, and only the final sequence needs padding.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from wakeline.arguments import require_positive_int
from wakeline.functions.arrow import to_lists
from wakeline.llm.batches import chunk_by_text_size
from wakeline.llm.tokenizing import ID_TYPE, TextEncoder
from wakeline.operators.skew import lookup_join
from wakeline.session import materialize_table, share
from wakeline.sources import files

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger chunks contain more occurrences of each distinct word.
CHUNK_SCALE = 4


def default_tokenizer_file() -> str:
    """Return the URI of the default tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder if '://' in folder else 'file://' + os.path.abspath(folder)}/{DEFAULT_TOKENIZER}"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, producing one row per segment.

    Returns `doc_id`, `start` (token offset within the document), `length`, `ids` (little-endian unsigned
    32-bit integers), `doc_tokens`, `sequence_id` and `offset` (token offset within the sequence). Documents
    are concatenated in input partition and row order, and each ends with `eod_token_id`.

    Null or empty text yields only that token, and long text spans as many sequences as needed. Every row is packed,
    including duplicates and rows with a null id. Empty input produces empty output. Other columns are ignored.
    """
    require_positive_int("sequence_length", sequence_length)
    tokenized = materialize_table(
        _tokenize_with_offsets(
            docs, tokenizer_file or default_tokenizer_file(), eod_token_id
        )
    )
    with_offsets = lookup_join(
        tokenized, _partition_offsets(tokenized), ["partition"], "inner"
    )

    doc_start = col("partition_offset") + col("local_offset")
    doc_end = doc_start + col("doc_tokens")
    first_sequence, last_sequence = (
        call_function("div", position, lit(sequence_length))
        for position in (doc_start, doc_end - 1)
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    return with_offsets.withColumn(
        "sequence_id", explode(sequence(first_sequence, last_sequence))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring("ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize).alias(
            "ids"
        ),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_token_id: int = 0
) -> DataFrame:
    """Assemble segments from `pack_documents` into training rows: `sequence_id`, `input_ids` and `boundaries`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """

    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        token_ids = [
            np.frombuffer(b"".join(parts), ID_TYPE).astype(np.int32)
            for parts in sequences.to_pylist()
        ]
        lengths = np.array(
            [
                len(ids) if len(ids).bit_count() == 1 else sequence_length
                for ids in token_ids
            ]
        )
        rows = [
            np.pad(ids, (0, size - len(ids)), constant_values=pad_token_id)
            for ids, size in zip(token_ids, lengths)
        ]
        return to_lists(np.concatenate(rows), lengths)

    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            arrow_udf(concat_and_pad, "array<int>")(col("pieces.ids")).alias(
                "input_ids"
            ),
            transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer_file: str, eod_token_id: int
) -> DataFrame:
    """Return each document's token ids and its token offset within its partition."""
    spark = docs.sparkSession
    encoder = share(
        spark, TextEncoder(files.read_bytes(spark, tokenizer_file).decode())
    )
    eod_bytes = np.array([eod_token_id], ID_TYPE).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        running_total = 0
        for chunk in chunk_by_text_size(batches, CHUNK_SCALE):
            ids = pc.binary_join_element_wise(
                encoder.value.encode(chunk["text"]), eod_bytes, b""
            )
            counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "partition": np.full(len(chunk), partition_id, np.int32),
                    "local_offset": running_total + np.cumsum(counts) - counts,
                    "doc_tokens": counts,
                    "ids": ids,
                }
            )
            running_total += int(counts.sum())

    schema = "doc_id bigint, partition int, local_offset bigint, doc_tokens bigint, ids binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, schema
    )


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute each partition's global token offset. Only one total per partition is collected to the driver."""
    totals = (
        tokenized.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("partition")
    )
    offsets = pc.subtract(pc.cumulative_sum(totals["tokens"]), totals["tokens"])
    table = pa.table({"partition": totals["partition"], "partition_offset": offsets})
    return tokenized.sparkSession.createDataFrame(table)
