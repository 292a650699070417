"""Test the containment join against a brute-force comparison of all blocks and notices."""

import random
import re

import pytest

from peerlake.llm.licenses import WORD_PATTERN, scan_licenses
from peerlake.llm.queries import license_scan
from tests.llm.corpus import (
    make_documents_df,
    lower,
    make_document_rows,
    generate_words,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    notices = {
        f"label{size}": [" ".join(generate_words(rng, size, 60))]
        for size in (3, 5, 10, 14, 20)
    }
    texts = []
    for _ in range(150):
        excerpt = [
            word
            for word in rng.choice([*notices.values()])[0].split()
            if rng.random() < 0.9
        ]
        padding = [generate_words(rng, rng.randrange(50), 150) for _ in range(2)]
        texts.append(", ".join(padding[0] + excerpt + padding[1]).title())
    rows, expected = make_document_rows(texts), []
    for doc_id, text in rows:
        words, matches = re.findall(WORD_PATTERN, lower(text)), []
        for start in range(0, max(len(words) - 20, 1), 20):
            for label, (notice,) in sorted(notices.items()):
                notice_words = set(notice.split())
                overlap = len(notice_words & set(words[start : start + 40]))
                if 100 * overlap >= percent * len(notice_words):
                    matches.append((start, label, overlap / len(notice_words)))
        expected.append((doc_id, len(words), tuple(matches)))
    assert sum(bool(matches) for _, _, matches in expected) > 30
    actual = scan_licenses(
        make_documents_df(spark, rows), notices, {}, percent / 100
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.n_words, tuple(map(tuple, r.matches))) for r in actual], expected
    )


def test_detects_phrases_and_line_wrapped_notices(spark, tmp_path):
    texts = [
        "CC-BY, cc by; All\nRights_Reserved. cc",
        "Released under\n# the MIT\n# License.",
        "Released under the Apache License",
        "This is under the GNU General Public License, version 3.",
        "écc by cc byé general public",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        license_scan(spark, str(tmp_path)),
        [
            (0, 8, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 0.0),
            (1, 5, 0, None, None, "", "mit", 1.0),
            (2, 5, 0, None, None, "", "", 0.0),
            (3, 10, 1, 5, 5, "gpl", "gpl,gpl-3.0", 1.0),
            (4, 6, 0, None, None, "", "", 0.0),
            (5, 0, 0, None, None, "", "", 0.0),
        ],
    )
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
