"""Synthetic texts and edge-case rows for testing the corpus operators."""

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import build_arrow_table
from wakeline.llm.tables import DOCUMENTS
from wakeline.sources.tables import Table

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni sha shi ya mi".split(),
    "lo": "lo le ro re vo ve do de bre gno quo zé".split(),
    "mu": "schm ört äch würf pfl ung eit zwe ß üg".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "array bit block bytes cohort count draw fingerprint gram host ids kept key n_words node parent partition path "
    "queries row rows rule score size spans start text_key tokens trigram verdict words x0"
).split()


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate text in a synthetic language with a Zipf-like word frequency distribution."""
    vocabulary = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(SYLLABLES[language], repeat=size)
    ]
    cum_weights = list(accumulate(1 / (rank + 10) for rank in range(len(vocabulary))))
    return " ".join(
        random.Random(seed).choices(vocabulary, cum_weights=cum_weights, k=num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with new, unique words."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def frame(spark, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table, rows), table.schema)


def documents(spark, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return frame(
        spark,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def create_edge_case_documents(spark, text: str) -> DataFrame:
    """Create null, empty and blank documents (ids 1-3), plus `text` in a duplicated row (id 4) and a null-id row."""
    rows = [
        {"doc_id": doc_id, "text": value}
        for doc_id, value in enumerate([None, "", " \n\t", text], start=1)
    ]
    return with_conflicting_columns(
        frame(spark, DOCUMENTS, [*rows, rows[-1], {"text": text}])
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
