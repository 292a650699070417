"""Reference DuckDB SQL for the columns of `queries` that do not depend on a fitted model.

The statements favour obvious correctness over speed and assume that ids are unique.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_LOWERCASE_TEXT_SQL = f"translate(text, {_LOWERCASE_TRANSLATE_ARGS})"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_ORDER_WINDOW = "PARTITION BY doc_id ORDER BY place"


def _words(text_expr: str, pattern: str = _WORD_PATTERN) -> str:
    """Build SQL that returns one row per `word` of each document, with its zero-based `place`."""
    return f"""
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{pattern}') AS words FROM documents)
    """


def _build_ngrams_sql(ngram_size: int) -> str:
    """Build SQL that returns each n-gram of `words` as `passage`, with its starting `place`."""
    return f"""
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS ({_WORD_ORDER_WINDOW} ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {ngram_size}
    """


DEDUPLICATED_WORD_COUNTS = f"""
WITH words AS ({_words("text")}),
repeats AS (FROM ({_build_ngrams_sql(13)}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS gone FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents)
LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

# CRC-32 of the id's digits, one bit at a time. The large constant is its reflected polynomial.
_ID_CHECKSUM = """
xor(4294967295, list_reduce(
    [4294967295] || flatten([[ascii(c), 0, 0, 0, 0, 0, 0, 0] FOR c IN split(doc_id::text, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
))
"""

ADD_ONE_SCORES = f"""
WITH folds AS (SELECT doc_id, {_ID_CHECKSUM} % 7 = 2 AS held_out FROM documents),
tokens AS (
    FROM (SELECT doc_id, word FROM ({_words(_LOWERCASE_TEXT_SQL)}) UNION ALL SELECT doc_id, ' ' FROM documents)
    JOIN folds USING (doc_id)
),
counts AS (SELECT word, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY word),
totals AS (SELECT coalesce(sum(uses), 0)::bigint AS train_tokens, count(*) AS known FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    fsum(log10((coalesce(uses, 0) + 1) / (train_tokens + known + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY ALL
"""

LICENSE_PHRASES = f"""
WITH words AS ({_words(_LOWERCASE_TEXT_SQL, _LICENSE_WORD_PATTERN)}),
places AS (
    SELECT doc_id, place, lead(word) OVER own AS next, lead(word, 2) OVER own AS third, CASE
        WHEN word = 'cc' AND next = 'by' THEN 'cc-by'
        WHEN word = 'general' AND next = 'public' AND third = 'license' THEN 'gpl'
        WHEN word = 'all' AND next = 'rights' AND third = 'reserved' THEN 'reserved'
    END AS label
    FROM words WINDOW own AS ({_WORD_ORDER_WINDOW})
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id FROM documents) LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

QUALITY_METRICS = f"""
WITH words AS ({_words("text")}),
repeats AS (FROM ({_build_ngrams_sql(3)}) QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
repeated AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY doc_id
),
texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents
)
SELECT doc_id, len(regexp_extract_all(body, '{_WORD_PATTERN}')) AS n_words,
    length(body) - length(regexp_replace(body, '{_WORD_PATTERN}', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

LONGEST_URL_RULES = f"""
WITH rules(domain, prefix) AS (VALUES
    ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
    ('com', '/fr/'), ('com', '/de/')
),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, max_by(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

PATTERN_BASED_PII = r"""
WITH kinds(rank, kind, pattern) AS (VALUES
    (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
    (2, 'ip', '[0-9]+(\.[0-9]+){3}'),
    (3, 'card', '[0-9]([\x20-]?[0-9])+'),
    (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
),
cut AS (
    SELECT doc_id, rank, kind,
        regexp_extract_all(text, pattern) AS items, regexp_split_to_array(text, pattern) AS gaps
    FROM documents, kinds
),
matches AS (
    SELECT doc_id, rank, kind, unnest(items) AS item, unnest(gaps[:len(items)]) AS gap,
        unnest(range(len(items))) AS place
    FROM cut
),
placed AS (
    SELECT *, [digit::int FOR digit IN regexp_extract_all(reverse(item), '[0-9]')] AS digits,
        sum(length(gap || item)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop
    FROM matches
),
spans AS (
    SELECT *, concat_ws(':', kind, stop - length(item), stop) AS span FROM placed
    WHERE CASE kind
        WHEN 'ip' THEN list_max([try_cast(part AS double) FOR part IN split(item, '.')]) <= 255
        WHEN 'card' THEN len(digits) BETWEEN 13 AND 19
            AND list_sum([if(i % 2 = 1, d, 2 * d % 10 + d // 5) FOR d, i IN digits]) % 10 = 0
        WHEN 'phone' THEN len(digits) BETWEEN 9 AND 15
        ELSE true
    END
)
SELECT doc_id,
    count(*) FILTER (kind = 'email') AS n_email, count(*) FILTER (kind = 'ip') AS n_ip,
    count(*) FILTER (kind = 'card') AS n_card, count(*) FILTER (kind = 'phone') AS n_phone,
    sha256(coalesce(string_agg(span, ',' ORDER BY rank, place), '')) AS base_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS ({_words(_LOWERCASE_TEXT_SQL)}),
shingles AS (
    SELECT doc_id, passage FROM ({_build_ngrams_sql(2)})
    UNION SELECT doc_id, min(word) FROM words GROUP BY doc_id HAVING count(*) = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (passage)
    WHERE 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(origin, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT origin, other FROM reached JOIN links USING (doc_id)
),
sizes AS (SELECT DISTINCT doc_id, size FROM sized)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id,
    doc_id = min(origin) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

RESPONSES_AND_REVISITS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last,
        CASE WHEN strlen(payload) >= 1000 THEN nullif(last, page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
