"""Detect documents that contain benchmark items, including reordered or non-contiguous matches."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import window_coverage_mask, splitmix64
from peerlake.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    select_id_and_text,
    map_text_batches,
    anti_join_documents,
    materialize_step,
)
from peerlake.llm.tiling import find_greedy_tiles
from peerlake.llm.words import (
    LOWER_CASE_WITHOUT_PUNCTUATION,
    Words,
    compute_rolling_hashes,
)
from peerlake.operators.joins import salted_lookup
from peerlake.sources.scratch import materialize_with_cleanup

# Maximum size of the broadcast Bloom filter of seeds, in 64-bit words (32 MB). With tens of
# millions of seeds, more false positives reach the join, but the result is unchanged.
MAX_FILTER_WORDS = 1 << 22
_BLOOM_FILTER_SHIFTS = (34, 40, 46, 52, 58)

_TILE_ARROW_TYPE = pa.struct(
    {"item_word": pa.int64(), "doc_word": pa.int64(), "length": pa.int64()}
)
_TILES_SPARK_TYPE = "array<struct<item_word: long, doc_word: long, length: long>>"


@dataclass(frozen=True)
class OverlapSettings:
    """Contamination thresholds: matches of `min_match` or more words must cover `percent` of an item."""

    min_match: int = 5
    percent: int = 50

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.percent <= 100:
            raise ValueError("min_match must be at least 1, and percent from 1 to 100")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Compare every document's `text` with every benchmark item (`item_id`, `text`).

    Matching ignores ASCII punctuation and case. A *seed* is an n-gram of `min_match` words. A
    single scan prunes each document to the words covered by seeds that pass the benchmark's Bloom
    filter, since tiles cannot occur elsewhere. A join on the seeds produces candidate document-item
    pairs, and greedy string tiling measures the item coverage of each pair.

    Returns one row per input row with `doc_id`, `contaminated`, `coverage` (the maximum over
    matched items, or 0), `items` (each match's `item_id`, `coverage` and `tiles`) and `key`.
    Documents and items that are null, empty or shorter than `min_match` never match. Duplicate
    items count once. Duplicate documents, and those with a null or non-unique ID, are each
    evaluated on their own text.
    """
    spark = docs.sparkSession

    def compute_contamination() -> DataFrame:
        seed_schema = f"key {DOCUMENT_KEY_TYPE}, places array<long>, words array<long>, seeds array<long>"
        benchmark_docs = benchmark.selectExpr("item_id AS doc_id", "text").distinct()
        items = materialize_step(
            map_text_batches(
                select_id_and_text(benchmark_docs, document_key()),
                partial(_extract_seeds, overlap, None),
                seed_schema,
            ).selectExpr("key AS item", "words AS item_words", "seeds")
        )
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(items))
        scanned_docs = materialize_step(
            map_text_batches(
                select_id_and_text(docs, document_key()),
                lambda batch: _extract_seeds(overlap, bloom.value, batch),
                seed_schema,
            )
        )
        candidate_docs = scanned_docs.where("size(seeds) > 0").dropDuplicates(["key"])
        doc_seeds = scanned_docs.select(
            "key", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        candidate_pairs = salted_lookup(
            doc_seeds, _prefix_filter_seeds(items, overlap), "seed"
        )
        candidate_pairs = materialize_step(
            candidate_pairs.select("key", "item").distinct()
        )
        matches = (
            salted_lookup(candidate_pairs, items.drop("seeds"), "item")
            .join(candidate_docs.drop("seeds"), "key")
            .mapInArrow(
                partial(_compute_tilings, overlap),
                f"key {DOCUMENT_KEY_TYPE}, item_id long, coverage double, tiles {_TILES_SPARK_TYPE}",
            )
        )
        matches_by_doc = matches.groupBy("key").agg(
            F.expr("max(coverage) AS coverage"),
            F.expr(
                "array_sort(collect_list(struct(item_id, coverage, tiles))) AS items"
            ),
        )
        return scanned_docs.join(matches_by_doc, "key", "left").selectExpr(
            "key.doc_id",
            "coverage IS NOT NULL AS contaminated",
            "coalesce(coverage, 0) AS coverage",
            "coalesce(items, array()) AS items",
            "key",
        )

    return materialize_with_cleanup(spark, compute_contamination)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all input columns."""
    return anti_join_documents(
        docs, find_contamination(docs, benchmark, overlap).where("contaminated")
    )


def _extract_seeds(
    overlap: OverlapSettings, bloom: np.ndarray | None, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract seeds that pass the optional Bloom filter, with the words and positions they cover."""
    words = Words(batch["text"], LOWER_CASE_WITHOUT_PUNCTUATION)
    seed_starts, _ = words.windows(overlap.min_match)
    seeds = splitmix64(
        compute_rolling_hashes(words.hashes, overlap.min_match)[seed_starts]
    ).view(np.int64)
    if bloom is not None:
        for shift in _BLOOM_FILTER_SHIFTS:
            hits = np.flatnonzero(
                bloom[seeds & len(bloom) - 1] >> (seeds >> shift & 63) & 1
            )
            seed_starts = seed_starts[hits]
            seeds = seeds[hits]
    covered_indices = np.flatnonzero(
        window_coverage_mask(seed_starts, overlap.min_match, len(words.starts))
    )
    word_offsets = np.searchsorted(covered_indices, words.bounds).astype(np.int32)
    seed_offsets = np.searchsorted(seed_starts, words.bounds).astype(np.int32)
    positions = covered_indices - np.repeat(words.bounds[:-1], np.diff(word_offsets))
    return pa.record_batch(
        {
            "key": batch["key"],
            "places": pa.ListArray.from_arrays(word_offsets, positions),
            "words": pa.ListArray.from_arrays(
                word_offsets, words.hashes[covered_indices].view(np.int64)
            ),
            "seeds": pa.ListArray.from_arrays(seed_offsets, seeds),
        }
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's low bits select a word, its high bits five bits to set."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    bloom = np.zeros(min(4 << seeds.count().bit_length(), MAX_FILTER_WORDS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    filter_words = seeds.groupBy(F.expr(f"seed & {len(bloom) - 1}")).agg(
        F.expr(f"bit_or({mask_expr})")
    )
    indices, masks = filter_words.toArrow().columns
    bloom[indices.to_numpy()] = masks.to_numpy()
    return bloom


def _prefix_filter_seeds(items: DataFrame, overlap: OverlapSettings) -> DataFrame:
    """Return (`seed`, `item`) pairs, pruning each item's most frequent seeds by prefix filtering.

    The pruned seeds alone cannot reach the coverage threshold, so any matching document contains a
    remaining seed. This avoids a join explosion when thousands of items start with the same
    instruction and documents quote it.
    """
    seeds = items.select("item", F.posexplode("seeds").alias("place", "seed"))
    seeds_with_counts = salted_lookup(
        seeds, seeds.groupBy("seed").agg(F.count("*").alias("uses")), "seed"
    )
    ngram_size = overlap.min_match
    return (
        seeds_with_counts.groupBy("item")
        .agg(F.expr("array_sort(collect_list(struct(place, seed, uses))) AS seeds"))
        .selectExpr("*", f"size(seeds) + {ngram_size - 1} AS n_words")
        .selectExpr(
            "item",
            "seeds",
            f"""element_at(
                sort_array(transform(sequence(1, n_words), word -> array_max(
                    slice(seeds, greatest(word - {ngram_size - 1}, 1), least(word, {ngram_size})).uses
                )), false),
                int(ceil(n_words * {overlap.percent} / 100))
            ) AS most_uses""",
        )
        .selectExpr("item", "most_uses", "inline(seeds)")
        .where("uses <= most_uses")
        .select("seed", "item")
    )


def _compute_tilings(
    overlap: OverlapSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, coverages, tilings = [], [], []
        for row_index, list_scalars in enumerate(
            zip(batch["item_words"], batch["words"], batch["places"])
        ):
            item_words, doc_words, positions = (
                scalar.values.to_numpy() for scalar in list_scalars
            )
            # Insert a zero sentinel between non-adjacent words so that tiles cannot span the gap.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            doc_words, positions = np.insert(doc_words, gaps, 0), np.insert(
                positions, gaps, -1
            )
            tiles = find_greedy_tiles(
                item_words.view(np.uint64), doc_words.view(np.uint64), overlap.min_match
            )
            num_matched = sum(tile.length for tile in tiles)
            if 100 * num_matched >= overlap.percent * len(item_words):
                row_indices.append(row_index)
                coverages.append(num_matched / len(item_words))
                tilings.append(
                    [(i, positions[j], length) for i, j, length in sorted(tiles)]
                )
        if row_indices:
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "item_id": batch["item"].field("doc_id").take(row_indices),
                    "coverage": coverages,
                    "tiles": pa.array(tilings, pa.list_(_TILE_ARROW_TYPE)),
                }
            )
