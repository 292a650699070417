"""License scanning as an exact set-containment join, using only built-in Spark functions."""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.documents import document_key, lower_ascii, materialize_step
from peerlake.llm.license_notices import NOTICES, PHRASES

# Digits, lower-case ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The templates are broadcast, so catalogues with more words than this are rejected.
MAX_CATALOGUE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.95,
) -> DataFrame:
    """Find every block of `text` that contains at least `threshold` of a notice's distinct words.

    Blocks are twice as long as the longest notice and overlap by half, so a notice always fits in
    one block regardless of line wrapping. Notice words are ordered by ascending frequency across
    all blocks of the corpus. A block and a notice are compared only if they pass the prefix, length
    and positional filters: their prefixes share a word, the block has enough words, and both have
    enough words after the shared one (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008). These filters produce no false negatives. Blocks are never shuffled.

    Returns, for each row, `doc_id`, `n_words`, `phrases` (the `first_word` and `label` of each
    exact phrase match) and `matches` (the `first_word` of each matching block, with the notice's
    `label` and `containment`). Word positions are zero-based, and words are compared with A-Z
    lower-cased. Null or empty text yields zero words and empty lists. Duplicate rows and rows with
    null or non-unique ids each get the result for their own text.
    """
    templates = [
        (label, _words(text)) for label, texts in notices.items() for text in texts
    ]
    if (
        not 0 < threshold <= 1
        or not templates
        or not all(words for _, words in templates)
    ):
        raise ValueError(
            "give a threshold above 0 and up to 1, and notices that have words"
        )
    if sum(len(words) for _, words in templates) > MAX_CATALOGUE_WORDS:
        raise ValueError(f"the notices have more than {MAX_CATALOGUE_WORDS} words")
    vocabulary = sorted({word for _, words in templates for word in words})
    stride = max(len(words) for _, words in templates)

    text = lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit("")))
    tokenized = docs.select(
        document_key(),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    scanned = materialize_step(
        tokenized.select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            _find_phrase_positions(phrases).alias("phrases"),
            _split_into_blocks(vocabulary, stride).alias("blocks"),
        )
    )
    blocks = scanned.select("key", F.posexplode("blocks").alias("block", "words"))
    frequency = dict(blocks.select(F.explode("words")).groupBy("col").count().collect())
    words_by_frequency_desc = sorted(
        vocabulary, key=lambda word: -frequency.get(word, 0)
    )

    matches = _containment_join(blocks, templates, words_by_frequency_desc, threshold)
    match = F.struct(
        (F.col("block") * stride).alias("first_word"), "label", "containment"
    )
    matches_by_doc = matches.groupBy("key").agg(
        F.array_sort(F.collect_set(match)).alias("matches")
    )
    return scanned.join(matches_by_doc, "key", "left").select(
        "key.doc_id",
        "n_words",
        "phrases",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _find_phrase_positions(phrases: Mapping[str, str]) -> Column:
    def find_occurrences(words: list[str], label: str) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = (word == words[0]) & (
                F.slice("words", start + 1, len(words)) == F.lit(words)
            )
            return F.when(
                is_match,
                F.struct(start.alias("first_word"), F.lit(label).alias("label")),
            )

        matches = F.array_compact(F.transform("words", match_at))
        return F.when(F.array_contains("words", words[0]), matches).otherwise(F.array())

    empty_matches = F.array().cast("array<struct<first_word: long, label: string>>")
    phrase_matches = [
        find_occurrences(_words(phrase), label) for phrase, label in phrases.items()
    ]
    return F.array_sort(F.concat(empty_matches, *phrase_matches))


def _split_into_blocks(vocabulary: list[str], stride: int) -> Column:
    """Return each block's distinct words in `vocabulary`. Other words cannot add to an overlap."""

    def build_block(start: Column) -> Column:
        words = F.slice("words", start, 2 * stride)
        return F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    last_start = F.greatest(F.size("words") - stride, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last_start, F.lit(stride)), build_block)


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, list[str]]],
    words_by_frequency_desc: list[str],
    threshold: float,
) -> DataFrame:
    """Return the `label` and `containment` of each block-template match. May contain duplicates."""
    required_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(set(words))) for _, words in templates
    ]
    word_order = F.split(F.lit(" ".join(words_by_frequency_desc)), " ")
    ranks = F.transform("words", lambda word: F.array_position(word_order, word))
    ranks_rarest_first = F.sort_array(ranks, asc=False)

    index = (
        _create_templates_df(blocks.sparkSession, templates, required_overlaps)
        .select("label", "overlap", ranks_rarest_first.alias("template"))
        .select(
            "*",
            _prefix_tokens("template", F.col("overlap")).alias(
                "template_place", "token"
            ),
        )
    )
    probes = (
        blocks.where(F.size("words") >= min(required_overlaps))
        .select("key", "block", ranks_rarest_first.alias("tokens"))
        .select(
            "*",
            _prefix_tokens("tokens", F.lit(min(required_overlaps))).alias(
                "place", "token"
            ),
        )
    )
    length_filter = F.size("tokens") >= F.col("overlap")
    positional_filter = F.expr(
        "least(size(tokens) - place, size(template) - template_place) >= overlap"
    )
    return (
        probes.join(F.broadcast(index), "token")
        .where(length_filter & positional_filter)
        .withColumn("shared", F.size(F.array_intersect("tokens", "template")))
        .where("shared >= overlap")
        .selectExpr("key", "block", "label", "shared / size(template) AS containment")
    )


def _prefix_tokens(tokens_col: str, overlap: Column) -> Column:
    """Explode, with positions, the shortest prefix that any `overlap` tokens must intersect."""
    return F.posexplode(F.slice(tokens_col, 1, F.size(tokens_col) - overlap + 1))


def _create_templates_df(
    spark: SparkSession,
    templates: list[tuple[str, list[str]]],
    required_overlaps: list[int],
) -> DataFrame:
    rows = [
        F.struct(
            F.lit(label).alias("label"),
            F.array_distinct(F.split(F.lit(" ".join(words)), " ")).alias("words"),
            F.lit(overlap).alias("overlap"),
        )
        for (label, words), overlap in zip(templates, required_overlaps)
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
