"""Jobs that run the corpus operators on a data directory with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from wakeline.llm.conversation_trie import (
    Trie,
    build_conversation_trie,
    with_end_digests,
)
from wakeline.llm.decontamination import flag_contaminated
from wakeline.llm.html_text import extract_main_text
from wakeline.llm.language import fit_languages, identify_languages
from wakeline.llm.language_model import fit_language_model, score_texts
from wakeline.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from wakeline.llm.licenses import find_licenses
from wakeline.llm.near_duplicates import find_near_duplicate_groups
from wakeline.llm.packing import pack_documents
from wakeline.llm.personal_data import PII_KINDS, find_personal_data
from wakeline.llm.quality import evaluate_quality
from wakeline.llm.secret_scan import BASE_RULES, find_secrets
from wakeline.llm.spans import format_spans
from wakeline.llm.spelling import group_variants, extract_words
from wakeline.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    read_repartitioned,
)
from wakeline.llm.url_filter import ALLOW, BLOCK, ListedRule, classify_urls, mine_rules

LISTED_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    `LISTED_RULES` take precedence. The remaining rules are mined only from the labels: a page is unwanted if its
    matching `labels` row marks it as toxic or low quality.
    """
    pages = PAGES.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir).withColumnRenamed("doc_id", "page_id")
    is_unwanted = (col("toxic") == 1) | (col("quality") == 0)
    labelled = pages.join(labels, "page_id").select(
        "url", is_unwanted.alias("unwanted")
    )
    return classify_urls(pages, LISTED_RULES, mine_rules(labelled))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    return flag_contaminated(
        read_repartitioned(DOCUMENTS, spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text."""
    return extract_main_text(read_repartitioned(PAGES, spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("spans", lambda span: span.kind.isin(kinds))
    return _span_report(
        find_secrets(read_repartitioned(DOCUMENTS, spark, data_dir)), base_spans, kinds
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and list each chunk with a checksum of its token ids."""
    chunks = pack_documents(read_repartitioned(DOCUMENTS, spark, data_dir))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics, and mark it as kept unless it fails a rule or is an outlier."""
    return evaluate_quality(read_repartitioned(DOCUMENTS, spark, data_dir))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the unobfuscated matches."""
    base_spans = F.filter("spans", lambda span: ~span.disguised)
    return _span_report(
        find_personal_data(read_repartitioned(DOCUMENTS, spark, data_dir)),
        base_spans,
        PII_KINDS,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are `held_out` to measure accuracy."""
    docs = read_repartitioned(DOCUMENTS, spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles are at least 80 percent similar."""
    return find_near_duplicate_groups(
        read_repartitioned(DOCUMENTS, spark, data_dir), shingle_words=4, percent=80
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes. The base columns cover name matches only."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned = find_licenses(
        read_repartitioned(DOCUMENTS, spark, data_dir),
        NAME_TEMPLATES + NOTICE_TEMPLATES,
    )
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(NAME_TEMPLATES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").cast("bigint").alias("first_word"),
        array_max("base.first_word").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each conversation prefix, with the number of conversations sharing it and the tokens that saves."""
    return trie_report(build_conversation_trie(CONVERSATIONS.read(spark, data_dir)))


def trie_report(trie: Trie) -> DataFrame:
    """Return the trie nodes without their hashes, each with a digest of the conversations that end at that node."""
    report_cols = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    return with_end_digests(trie).select(*report_cols, "ends_sha256")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word of seven or more letters to a spelling at edit distance 1 that is at least 10x as frequent."""
    return group_variants(extract_words(read_repartitioned(DOCUMENTS, spark, data_dir)))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus. One seventh is `held_out` for evaluation."""
    docs = read_repartitioned(DOCUMENTS, spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 7 == 2, lit(True))
    model = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


JOBS = (
    url_verdicts,
    contaminated_documents,
    page_texts,
    document_secrets,
    packed_pieces,
    document_quality,
    document_personal_data,
    document_languages,
    near_duplicate_documents,
    document_licenses,
    conversation_prefixes,
    spelling_variants,
    document_likelihoods,
)


def _span_report(
    spans_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return spans_df.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
