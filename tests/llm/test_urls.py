"""Tests for URL rules and the path template tree on synthetic sites."""

import random

from pyspark.sql import functions as F

from peerlake.llm.queries import URL_RULES, url_filter
from peerlake.llm.urls import classify_urls
from tests.llm.corpus import make_df, generate_words
from tests.support import assert_same_rows, to_tuples

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://W.Example.ORG/en/12?q=/es/",
            "w.example.org",
            "/en/12",
            "example.org/en/1",
            0,
        ),
        ("http://example.org/es/", "example.org", "/es/", "example.org/es/", 0),
        ("http://example.org/ES/#x", "example.org", "/ES/", "org/", 1),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", 1),
        ("http://example.org?/es/", "example.org", "", None, 1),
        ("x://com/de/?u=http://example.org/", "com", "/de/", "com/de/", 0),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, 1),
        ("http://É.example.com/fr/a\nb", "É.example.com", "/fr/a\nb", "com/fr/", 1),
        ("http://example.net" + "/a" * 3000, "example.net", "/a" * 3000, None, 1),
        ("example.org/es/", "", "", None, 1),
        ("", "", "", None, 1),
        (None, "", "", None, 1),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = make_df(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids], PAGES_SCHEMA
    )
    assert_same_rows(
        classify_urls(pages_df, F.col("spam"), URL_RULES).drop(
            "template", "bad_purity"
        ),
        [
            (page_id, *case[1:4], "allow" if case[4] else "block")
            for page_id, case in cases_with_ids
        ],
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    rng = random.Random(1)
    sections = [
        ("a.example/user/{name}/ads", 0.97, "/user/*/ads"),
        ("a.example/user/{name}/essay", 0.03, "/user/*/essay"),
        ("a.example/casino/{number}", 0.97, "/{casino,...}/{n}"),
        ("a.example/pills/{number}", 0.97, "/{casino,...}/{n}"),
        ("a.example/news/{number}", 0.03, "/news/{n}"),
        ("b.example/casino/{number}", 0.03, "/casino/{n}"),
        ("b.example/{token}", 0.97, "/{id}"),
    ]
    rows, expected = [], []
    for url, spam_rate, template in sections:
        for number in range(90):
            name = "-".join(generate_words(rng, 3))
            token = rng.randbytes(12).hex()
            label = None if number >= 60 else number < 60 * spam_rate
            if label is None:
                expected.append(
                    (len(rows), "block" if spam_rate > 0.5 else "allow", template)
                )
            rows.append(
                (
                    len(rows),
                    "http://" + url.format(name=name, number=number, token=token),
                    label,
                )
            )
    classified_df = classify_urls(make_df(spark, rows, PAGES_SCHEMA), F.col("spam"))
    unlabelled_df = classified_df.where("page_id % 90 >= 60").select(
        "page_id", "verdict", "template"
    )
    assert_same_rows(unlabelled_df, expected)


def test_single_spam_label_does_not_block_urls(spark):
    rows = [(n, f"http://a.example/post/{n}", False) for n in range(20)]
    pages_df = make_df(
        spark, [*rows, (20, "http://a.example/about", True)], PAGES_SCHEMA
    )
    assert set(to_tuples(classify_urls(pages_df, F.col("spam")).select("verdict"))) == {
        ("allow",)
    }
    assert classify_urls(make_df(spark, [], PAGES_SCHEMA), F.col("spam")).count() == 0


def test_every_sample_page_gets_one_verdict(spark, data_root):
    classified_df = url_filter(spark, str(data_root / "sf0.01"))
    pages_df = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    assert_same_rows(classified_df.select("page_id"), pages_df.select("page_id"))
    assert set(to_tuples(classified_df.select("verdict"))) == {("allow",), ("block",)}
