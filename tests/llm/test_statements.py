"""Test the queries against reference SQL on the sample tables plus edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peerlake.llm import queries, statements
from tests.llm.corpus import EDGE_CASE_TEXTS

STATEMENTS = {
    queries.substring_dedup: statements.DEDUPLICATED_WORD_COUNTS,
    queries.language_model_scores: statements.ADD_ONE_SCORES,
    queries.license_scan: statements.LICENSE_PHRASES,
    queries.quality_rules: statements.QUALITY_METRICS,
    queries.url_filter: statements.LONGEST_URL_RULES,
    queries.personal_data_spans: statements.PATTERN_BASED_PII,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS,
    queries.warc_round_trip: statements.RESPONSES_AND_REVISITS,
}

# The addresses and numbers are synthetic test data.
TRICKY_TEXTS = [
    "🦉 a@b.example@c.example 1.2.3.4.5.6.7.8 1.2.3.256 0001.2.3.4 +1 (555) 010-0199. +12",
    "4111 1111-1111 1111, 4111111111111112, 9 4111 1111 1111 1111 and ++44 20 7946 0000",
    "CC BY cc-by-sa; ALL\nRIGHTS_reserved. GNU General Public License all rights",
    "a b c\r\na b c\na b c\r\n \n \n#*$%&|<> a b",
]
TRICKY_URLS = [
    None,
    "example.org/es/1",
    "HTTP://WWW.Example.ORG/en/12?x=/es/",
    "http://example.org",
    "http://notexample.org/es/#a://b",
    "://com/fr/",
    "http://example.com:80/de/",
    "http://example.com?a=/de/",
]


@pytest.fixture(scope="module")
def corpus(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    payloads = [None, "", "é" * 500, "x" * 999] * 2
    extra_rows = {
        "documents": [
            {"doc_id": -n, "text": text}
            for n, text in enumerate((EDGE_CASE_TEXTS + TRICKY_TEXTS) * 2, 1)
        ],
        "pages": [
            {"page_id": -n, "url": url, "html": html}
            for n, (url, html) in enumerate(zip(TRICKY_URLS, payloads, strict=True), 1)
        ],
        "labels": [],
    }
    for name, rows in extra_rows.items():
        sample = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, corpus, query):
    conn = duckdb.connect()
    for table_path in corpus.iterdir():
        conn.read_parquet(str(table_path)).create_view(table_path.stem)
    expected = conn.sql(STATEMENTS[query]).to_arrow_table()
    actual = query(spark, str(corpus)).toArrow().select(range(expected.num_columns))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_columns, expected_columns = (
        table.sort_by(table.column_names[0]).to_pydict() for table in (actual, expected)
    )
    for name, values in expected_columns.items():
        is_float = pa.types.is_floating(expected[name].type)
        assert actual_columns[name] == (
            pytest.approx(values, rel=1e-9) if is_float else values
        ), name
