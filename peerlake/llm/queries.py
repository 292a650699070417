"""Queries that apply each corpus operator to a full table, given a session and a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.decontamination import find_contamination
from peerlake.llm.documents import ensure_parallelism
from peerlake.llm.language_model import score_documents
from peerlake.llm.licenses import scan_licenses
from peerlake.llm.near_duplicates import SimilaritySettings, group_near_duplicates
from peerlake.llm.personal_data import find_personal_data
from peerlake.llm.pieces import encode_documents
from peerlake.llm.quality import evaluate_quality
from peerlake.llm.substrings import remove_repeated_passages
from peerlake.llm.urls import Rule, classify_urls, url_path
from peerlake.llm.warc import PAGE_ID_PATTERN, read_warc, write_warc
from peerlake.operators.joins import salted_lookup
from peerlake.sources.scratch import new_scratch_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# PII kinds that can be detected by format alone, without a context keyword.
PATTERN_BASED_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text."""
    return encode_documents(ensure_parallelism(read_table(spark, folder, "documents")))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, folder, "documents"), is_held_out)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licenses in each document by exact name (`base_labels`) or by license notice."""

    def format_labels(labels: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(
        ensure_parallelism(read_table(spark, folder, "documents"))
    ).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels(F.concat("phrases.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality metrics and results. `base_failed` covers only length and word repetition."""
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.expr(
            "arrays_overlap(broken_rules, array('too_short', 'repeated_words')) AS base_failed"
        ),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page using `URL_RULES`, falling back to its path template.

    A page whose path ends in the id of a labelled document inherits that document's quality label.
    """
    doc_id = F.regexp_extract(url_path("url"), r"/([0-9]+)(/|\.html)?$", 1).try_cast(
        "long"
    )
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = (
        read_table(spark, folder, "labels")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    return classify_urls(
        salted_lookup(pages, labels, "doc_id", "left"), F.col("is_bad"), URL_RULES
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the pattern-based kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_BASED_PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PATTERN_BASED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents that share 80% of their two-word shingles."""
    documents = read_table(spark, folder, "documents")
    return group_near_duplicates(documents, SimilaritySettings(shingle_words=2)).drop(
        "key"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest coverage."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.col("items.item_id").cast("array<string>"), ",").alias(
        "item_ids"
    )
    contamination_df = find_contamination(documents, benchmark)
    return contamination_df.select("doc_id", "contaminated", "coverage", item_ids)


def warc_round_trip(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all pages to `target` as WARC, then read back the metadata of each record."""

    def extract_page_id(record_id_col: str) -> Column:
        return F.regexp_extract(record_id_col, PAGE_ID_PATTERN, 1).try_cast("long")

    target = target or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), target)
    return read_warc(spark, target, payloads=False).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to_id").alias("refers_to"),
    )
