"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve their input columns, regardless of name; the last ignores extra columns. Every stage processes texts
of any length without truncation, treats rows with a null id like any other row unless documented otherwise, and
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.language import fit_languages, keep_known_languages
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.packing import pack_documents
from wakeline.llm.secret_scan import redact_secrets
from wakeline.llm.tables import BENCHMARK, DOCUMENTS, read_repartitioned
from wakeline.session import materialize_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled languages and drop texts that match none, are null or contain no letters.

    Unlabelled rows are also classified, and duplicate rows are kept or dropped together. Ties between languages are
    broken by name in ascending order. Raises an error if there are more than 256 labelled languages.
    """
    return keep_known_languages(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Rows with null or empty text or a null id are not clustered and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the benchmark in `sf_dir`.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null and empty texts are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each segment with its ids.

    A null or empty text produces only its end token, and every copy of a duplicate row is packed.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = read_repartitioned(DOCUMENTS, spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
