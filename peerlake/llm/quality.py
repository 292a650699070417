"""Apply quality rules to documents and reject hosts with high failure rates."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import Groups, window_coverage_mask, splitmix64, sum_segments
from peerlake.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    select_id_and_text,
    map_text_batches,
    semi_join_documents,
    materialize_step,
)
from peerlake.llm.words import Words, compute_rolling_hashes
from peerlake.operators.joins import salted_lookup

# Maps each rule name to a SQL predicate on the metrics that is true when a document fails the rule.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 25 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
}
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
# Bounds the prior strength between one document and a million (when hosts differ only by chance).
_CORRELATION_RANGE = 1e-6, 0.5


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Evaluate each document on its own `text` and on the failure rate of its `host`.

    Returns `doc_id`, `key`, `host`, the `METRIC_COLUMNS`, the names of the `broken_rules`, the
    columns from `evaluate_hosts`, and `kept`, which is true if all rules pass and the host is not
    rejected. The metrics count words, code points in words, `SYMBOLS`, duplicate lines, words in
    repeated trigrams, non-blank lines, and uppercase ASCII letters.

    Null or empty text has no words and fails `too_short`. Rows with a null host are evaluated on
    text alone. Every input row, including duplicates and rows with a null id, counts towards its
    host and produces one output row.
    """
    host = F.col(host) if isinstance(host, str) else host
    text_df = select_id_and_text(
        docs, document_key(), host.cast("string").alias("host")
    )
    schema = ", ".join(
        [
            f"key {DOCUMENT_KEY_TYPE}",
            "host string",
            *[f"{name} long" for name in METRIC_COLUMNS],
        ]
    )
    violations = [F.when(F.expr(condition), name) for name, condition in rules.items()]
    metrics_df = materialize_step(
        map_text_batches(text_df, _compute_metrics, schema).withColumn(
            "broken_rules", F.array_compact(F.array(*violations).cast("array<string>"))
        )
    )
    evaluated_df = salted_lookup(
        metrics_df, evaluate_hosts(metrics_df, max_host_rate), "host", "left"
    )
    return evaluated_df.fillna({"host_rejected": False}).selectExpr(
        "key.doc_id", "*", "size(broken_rules) = 0 AND NOT host_rejected AS kept"
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    return semi_join_documents(docs, evaluate_quality(docs, **options).where("kept"))


def evaluate_hosts(
    metrics_df: DataFrame, max_host_rate: float, z_threshold: float = 2.0
) -> DataFrame:
    """Return the `host_failure_rate` and `host_rejected` flag for each `host`.

    The rate is the fraction of documents with `broken_rules`, shrunk towards a beta prior fitted to
    all hosts so that a small host is not rejected for a few bad pages. A host is rejected if its
    rate exceeds both `max_host_rate` and the corpus mean by more than `z_threshold` posterior
    standard deviations.
    """
    host_counts_df = materialize_step(
        metrics_df.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("double(count(*)) AS n"),
            F.expr("count_if(size(broken_rules) > 0) AS failed"),
        )
    )
    prior_mean, prior_strength = _estimate_beta_prior(host_counts_df)
    rate = (F.col("failed") + prior_mean * prior_strength) / (
        F.col("n") + prior_strength
    )
    stddev = F.sqrt(rate * (1 - rate) / (F.col("n") + prior_strength + 1))
    is_rejected = rate - z_threshold * stddev > max(max_host_rate, prior_mean)
    return host_counts_df.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def _estimate_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (in documents) by beta-binomial method of moments."""
    n_hosts, n_docs, n_failed, sum_squared_sizes, weighted_squared_rates = (
        host_counts_df.selectExpr(
            "count(*)",
            "sum(n)",
            "sum(failed)",
            "sum(n * n)",
            "sum(failed / n * failed)",
        ).first()
    )
    if not n_hosts:
        return 0.0, 1.0
    mean = n_failed / n_docs
    denominator = n_docs - sum_squared_sizes / n_docs - (n_hosts - 1)
    correlation = 0.0
    if 0 < mean < 1 and denominator > 1e-9:
        chi_squared = (weighted_squared_rates - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / denominator
    return mean, 1 / float(np.clip(correlation, *_CORRELATION_RANGE)) - 1


def _compute_metrics(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"])
    data = words.data
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    ]
    continuation_bytes = sum_segments(data & 0xC0 == 0x80, words.text_bounds)
    return pa.record_batch(
        {
            "key": batch["key"],
            "host": batch["host"],
            "n_words": words.counts,
            "word_chars": sum_segments(words.ends - words.starts, words.bounds)
            - continuation_bytes,
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in words.texts
            ],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
            "n_repeat_words": sum_segments(_repeated_window_mask(words), words.bounds),
            "n_lines": [len(lines) for lines in lines_per_doc],
            "n_capitals": sum_segments(
                (data >= ord("A")) & (data <= ord("Z")), words.text_bounds
            ),
        }
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    window_starts, doc_indices = words.windows(REPEAT_WINDOW)
    hashes = compute_rolling_hashes(words.hashes, REPEAT_WINDOW)[window_starts]
    group_ids = Groups(hashes + splitmix64(doc_indices.view(np.uint64))).member
    return window_coverage_mask(
        window_starts[np.bincount(group_ids)[group_ids] > 1],
        REPEAT_WINDOW,
        len(words.starts),
    )
