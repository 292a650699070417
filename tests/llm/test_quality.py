"""Tests for quality metrics (against a pure-Python reference) and host-level filtering."""

import random
import re
from collections import Counter

import pytest

from peerlake.llm.quality import drop_low_quality, evaluate_hosts, evaluate_quality
from peerlake.llm.queries import quality_rules
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_document_rows,
    generate_words,
    windows,
    split_words,
)
from tests.support import assert_same_rows, to_tuples


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(trigrams := windows(words, 3))
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference(spark, tmp_path):
    rng = random.Random(1)
    parts = [*generate_words(rng, 6), "#|", "<é>", "🦉", "\n", "\n", "\r\n", "\n\n"]
    rows = make_document_rows(
        [" ".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(100)]
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = to_tuples(quality_rules(spark, str(tmp_path)))
    assert_same_rows(
        [row[:7] for row in actual],
        [(doc_id, *compute_expected_metrics(t)) for doc_id, t in rows],
    )
    assert not any(row[6] and row[7] for row in actual)


def test_drops_entire_host_only_with_enough_failing_pages(spark):
    rng, rows = random.Random(2), []
    hosts = {"farm": (60, 4), "small": (2, 1), None: (60, 4)} | {
        f"h{n}": (n, 40) for n in range(12)
    }
    for host, (num_bad, num_good) in hosts.items():
        texts = ["buy now"] * num_bad + [
            " ".join(generate_words(rng, 60)) for _ in range(num_good)
        ]
        rows += [(len(rows) + n, text, "en", host) for n, text in enumerate(texts)]
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        host: num_good for host, (_, num_good) in hosts.items() if host != "farm"
    }
    assert dict(to_tuples(filtered_df.groupBy("source").count())) == expected


def test_failure_rate_prior_is_estimated_from_hosts(spark):
    rng, rows = random.Random(3), [("new", ["rule"])]
    for host in range(600):
        failure_rate = rng.betavariate(2, 8)
        rows += [
            (str(host), ["rule"] * (rng.random() < failure_rate))
            for _ in range(rng.randrange(5, 60))
        ]
    violations_df = make_df(spark, rows, "name string, broken_rules array<string>")
    hosts_df = evaluate_hosts(
        violations_df.selectExpr("name AS host", "broken_rules"), 0.5
    )
    assert hosts_df.where("host = 'new'").first().host_failure_rate == pytest.approx(
        3 / 11, abs=0.02
    )


def test_reports_violated_rules_by_name(spark):
    words = generate_words(random.Random(4), 80)
    texts_by_rule = {
        "": " ".join(words),
        "too_short": " ".join(words[:49]),
        "repeated_words": " ".join(words * 2),
        "repeated_lines": " ".join(words) + "\nmenu" * 4,
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
    }
    actual = (
        evaluate_quality(make_documents_df(spark, enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.broken_rules) for row in actual] == list(texts_by_rule)
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0
