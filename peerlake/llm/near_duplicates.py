"""Near-duplicate detection using LSH banding of SetSketch registers and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import Groups, is_run_start
from peerlake.llm.components import first_in_each_task, find_min_connected_nodes
from peerlake.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    select_id_and_text,
    map_text_batches,
    semi_join_documents,
    materialize_step,
)
from peerlake.llm.setsketch import JointLikelihood, sketch_sets
from peerlake.llm.words import LOWER_CASE, Words, compute_rolling_hashes
from peerlake.operators.frames import union_by_name
from peerlake.operators.graphs import connected_components
from peerlake.operators.joins import find_skewed_keys, salted_lookup
from peerlake.sources.scratch import materialize_with_cleanup

# Skip verifying a pivot if a lower similarity is this much more likely, in nats, than the
# threshold. Any false negatives are still found by the tiled comparison.
REJECTION_LOG_LIKELIHOOD_RATIO = 14.0
# When sizing tiles, a document counts as at least this many shingles, which bounds pairs per tile.
_MIN_WEIGHT = 300
_SHINGLES_PER_CHUNK = 4096
_BUCKET_KEYS = ["band", "value"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Jaccard similarity threshold and candidate search settings for near-duplicate detection.

    With 60 bands of 7 registers, the probability that a pair at exactly 80 percent similarity
    shares no band is under one in a million; at 85 percent it is one in ten billion.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 60
    band_registers: int = 7
    # Exhaustive comparisons are split into tiles with about this many shingles on each side.
    tile_shingles: int = 300_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )
        if self.bands < 1 or not 0 < self.band_registers <= 8:
            raise ValueError("there must be a band, and each takes 1 to 8 registers")

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def is_reached(self, overlap, size, other_size):
        """Check whether Jaccard similarity meets the threshold, for scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Link documents with similar word shingle sets, and label the connected components.

    Returns, for each row, `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    component), `kept` (whether the row has that id) and `key`. Words have A-Z lower-cased. Every
    edge is verified against the full sets of 64-bit shingle hashes.

    Components are never expanded into all pairs. Documents with identical sets are first collapsed
    into one node, and a node is pruned from a bucket if it has too many unique shingles to match
    any member. Then:

    1. Each node's similarity to the pivot of each of its buckets is estimated by joint likelihood,
       and the best candidate is verified.
    2. Buckets that still span several components get a pivot from the largest, and step 1 is
       repeated for the nodes outside it. Even large components thus merge with one pair per node.
    3. The few remaining nodes are verified against every node they share a bucket with, in tiles
       of bounded size, so no edge is missed. Each tile returns only a spanning forest.

    Text shorter than a shingle counts as one shingle. Text that is null or has no words matches
    nothing. Duplicate rows get the same result. A null id is kept only if its component has no
    non-null id.
    """

    def label_documents() -> DataFrame:
        schema = (
            f"key {DOCUMENT_KEY_TYPE}, size long, set_hash binary, registers binary"
        )
        keyed_docs = select_id_and_text(docs, document_key())
        sketches = materialize_step(
            map_text_batches(keyed_docs, partial(_sketch_batch, similarity), schema)
        )
        nodes = materialize_step(
            sketches.where("size > 0")
            .groupBy("set_hash", "size", "registers")
            .agg(F.min("key").alias("key"), F.min("key.doc_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = _assign_components(nodes, docs, similarity)
        set_components = materialize_step(
            nodes.join(components, "node", "left").selectExpr(
                "set_hash", "first_id", "coalesce(component, node) AS component"
            )
        )
        group_ids = set_components.groupBy("component").agg(
            F.min("first_id").alias("group_id")
        )
        labels = salted_lookup(set_components, group_ids, "component").select(
            "set_hash", "group_id"
        )
        return (
            salted_lookup(sketches.drop("registers"), labels, "set_hash", "left")
            .withColumn("component_id", F.coalesce("group_id", "key.doc_id"))
            .selectExpr(
                "key.doc_id",
                "size AS n_shingles",
                "component_id",
                "key.doc_id <=> component_id AS kept",
                "key",
            )
        )

    return materialize_with_cleanup(docs.sparkSession, label_documents)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id per group, with all columns. Duplicate rows appear once."""
    return semi_join_documents(
        docs, group_near_duplicates(docs, similarity).where("kept"), once=True
    )


def _assign_components(
    nodes: DataFrame, docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the `component` of each `node` that shares a bucket with another node."""
    members = _find_candidate_buckets(nodes, similarity)
    skewed_keys = find_skewed_keys(members, *_BUCKET_KEYS)
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    texts = materialize_step(
        select_id_and_text(docs, document_key())
        .join(candidate_nodes, "key")
        .dropDuplicates(["key"])
        .select("node", "size", "registers", "text")
    )
    sketches = materialize_step(_with_common_shingles(texts, similarity).drop("text"))
    best_match_size = F.greatest("smallest", "common")
    members = materialize_step(
        members.join(sketches, "node")
        .where(similarity.is_reached(F.col("common"), F.col("size"), best_match_size))
        .selectExpr(
            *_BUCKET_KEYS, "node", "pivot", "node AS component", "pivot AS largest"
        )
    )

    def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
        merged = connected_components(
            components.toDF("member", "node"), edges, first_in_each_task
        )
        return materialize_step(merged.selectExpr("member AS node", "component"))

    components = sketches.selectExpr("node", "node AS component")
    for _ in range(2):
        pairs = _select_best_pivots(members, sketches, similarity)
        components = merge_components(
            components, _verify_pairs(pairs, texts, similarity)
        )
        members = _filter_mixed_buckets(members, components, skewed_keys)
        if members.isEmpty():
            return components
    return merge_components(
        components, _verify_pairs_in_tiles(members, texts, similarity)
    )


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return members of multi-node LSH buckets, with each bucket's `pivot` and `smallest` size."""
    width = similarity.band_registers
    banded = (
        nodes.withColumn(
            "band", F.expr(f"explode(sequence(0, {similarity.bands - 1}))")
        )
        .withColumn(
            "value",
            F.xxhash64(F.substring("registers", F.col("band") * width + 1, width)),
        )
        .select("band", "value", "node", "size")
    )
    buckets = materialize_step(
        banded.groupBy(*_BUCKET_KEYS)
        .agg(
            F.min("node").alias("pivot"),
            F.min("size").alias("smallest"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    return materialize_step(salted_lookup(banded.drop("size"), buckets, _BUCKET_KEYS))


def _with_common_shingles(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add `common`, the number of shingles shared with other nodes: an upper bound on overlap."""

    def extract_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _build_shingle_sets(batch["text"], similarity.shingle_words)
        shingles = Groups(np.concatenate(sets).view(np.int64))
        node_ids = np.repeat(
            batch["node"].to_numpy(), [len(shingle_set) for shingle_set in sets]
        )[shingles.example]
        node_ids[np.bincount(shingles.member) > 1] = -1
        return pa.record_batch({"shingle": shingles.keys, "node": node_ids})

    unique_shingle_counts = (
        map_text_batches(
            texts.select("node", "text"), extract_shingles, "shingle long, node long"
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("batches"))
        .where("node >= 0 AND batches = 1")
        .groupBy("node")
        .count()
    )
    texts_with_counts = texts.join(unique_shingle_counts, "node", "left")
    return texts_with_counts.withColumn(
        "common", F.col("size") - F.zeroifnull("count")
    ).drop("count")


def _filter_mixed_buckets(
    members: DataFrame, components: DataFrame, skewed_keys: dict
) -> DataFrame:
    """Keep members of multi-component buckets, adding the `largest` component and its `pivot`."""
    labeled_members = materialize_step(
        members.select(*_BUCKET_KEYS, "node").join(components, "node")
    )
    mixed_buckets = (
        labeled_members.groupBy(*_BUCKET_KEYS, "component")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min_by(node, xxhash64(band, node)) AS pivot"),
        )
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.expr("max(struct(n, component, pivot)) AS top"),
            F.expr("count(*) AS components"),
        )
        .where("components > 1")
        .selectExpr(*_BUCKET_KEYS, "top.component AS largest", "top.pivot")
    )
    return materialize_step(
        salted_lookup(labeled_members, mixed_buckets, _BUCKET_KEYS, hot=skewed_keys)
    )


def _select_best_pivots(
    members: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each node `a` with its most similar pivot `b`, unless the sketches rule them all out."""
    pair_cols = ["a", "b", "a_component", "b_component"]
    threshold = similarity.percent / 100

    def estimate_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            register_buffers = (
                b"".join(batch[f"{side}_registers"].to_pylist()) for side in "ab"
            )
            likelihood = JointLikelihood(
                *(
                    np.frombuffer(buffer, np.uint8).reshape(len(batch), -1)
                    for buffer in register_buffers
                ),
                *(batch[f"{side}_size"].to_numpy() for side in "ab"),
            )
            estimates = likelihood.estimate()
            log_likelihood_ratio = likelihood.log(estimates) - likelihood.log(threshold)
            is_candidate = (estimates >= threshold) | (
                log_likelihood_ratio < REJECTION_LOG_LIKELIHOOD_RATIO
            )
            yield batch.select(pair_cols).append_column("estimate", estimates).filter(
                is_candidate
            )

    unmerged_members = members.where("component != largest")
    pairs = materialize_step(
        unmerged_members.select("node", "pivot", "component", "largest")
        .toDF(*pair_cols)
        .distinct()
    )
    sketch_lookup = sketches.select("node", "size", "registers")
    return materialize_step(
        salted_lookup(pairs, sketch_lookup.toDF("b", "b_size", "b_registers"), "b")
        .join(sketch_lookup.toDF("a", "a_size", "a_registers"), "a")
        .mapInArrow(
            estimate_similarity,
            ", ".join([*(f"{name} long" for name in pair_cols), "estimate double"]),
        )
        .groupBy("a")
        .agg(F.max_by(F.struct(*pair_cols), "estimate").alias("pair"))
        .select("pair.*")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return component edges (`a`, `b`) for pairs whose exact similarity meets the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = Groups(np.concatenate([batch["a"], batch["b"]]))
        pair_texts = pa.concat_arrays([batch["text"], batch["other_text"]])
        sets = _build_shingle_sets(
            pair_texts.take(nodes.example), similarity.shingle_words
        )
        is_match = []
        for a, b in nodes.member.reshape(2, -1).T:
            overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            is_match.append(similarity.is_reached(overlap, len(sets[a]), len(sets[b])))
        matches = batch.filter(is_match)
        return pa.record_batch(
            {"a": matches["a_component"], "b": matches["b_component"]}
        )

    skewed_keys = find_skewed_keys(pairs.select(F.explode(F.array("a", "b"))), "col")
    for side, text_col in (("a", "text"), ("b", "other_text")):
        pairs = salted_lookup(
            pairs,
            texts.select("node", "text").toDF(side, text_col),
            side,
            hot=skewed_keys,
        )
    return map_text_batches(pairs, verify_batch, "a long, b long")


def _verify_pairs_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all components with similar members in a shared bucket.

    Buckets with the same largest component are pooled to avoid comparing a pair once per band. The
    comparison grid has the nodes outside that component as rows and all nodes as columns.
    """
    pooled_nodes = members.select("largest", "node", "component").distinct()
    pooled_nodes = materialize_step(
        pooled_nodes.join(texts.select("node", "size"), "node")
    )
    is_unmerged = F.col("component") != F.col("largest")
    tile_fraction = F.greatest("size", F.lit(_MIN_WEIGHT)) / similarity.tile_shingles
    grid_sizes = pooled_nodes.groupBy("largest").agg(
        F.ceil(F.sum(F.when(is_unmerged, tile_fraction))).alias("rows"),
        F.ceil(F.sum(tile_fraction)).alias("cols"),
    )
    grid_nodes = salted_lookup(pooled_nodes, grid_sizes, "largest").join(
        texts.select("node", "text"), "node"
    )

    def assign_tiles(
        nodes: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        return nodes.selectExpr(
            "largest",
            "component",
            "text",
            f"pmod(xxhash64(node), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replication_axis}s - 1)) AS {replication_axis}",
            f"{hash_axis == 'row'} AS is_row",
        )

    def verify_tile(tile):
        return _find_edges_in_tile(tile, similarity)

    tiles = union_by_name(
        [
            assign_tiles(grid_nodes.where(is_unmerged), "row", "col"),
            assign_tiles(grid_nodes, "col", "row"),
        ]
    )
    return tiles.groupBy("largest", "row", "col").applyInArrow(
        verify_tile, "a long, b long"
    )


def _find_edges_in_tile(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    sets = _build_shingle_sets(tile["text"], similarity.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    is_row = tile["is_row"].to_numpy()
    rows = np.flatnonzero(is_row)
    columns = np.flatnonzero(~is_row)
    overlaps = _compute_intersection_sizes(sets, is_row)
    row_idx, column_idx = np.nonzero(
        similarity.is_reached(overlaps, sizes[rows, None], sizes[columns])
    )
    components = Groups(tile["component"].to_numpy())
    edges = components.member[np.array([rows[row_idx], columns[column_idx]])]
    roots = components.keys[find_min_connected_nodes(edges, len(components.keys))]
    return pa.table({"a": components.keys, "b": roots}).filter(components.keys != roots)


def _compute_intersection_sizes(
    sets: list[np.ndarray], is_row: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each row set with each column set using matrix products."""
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    elements = Groups(np.concatenate(sets))
    on_both_sides = (elements.sum(is_row[set_ids]) > 0) & (
        elements.sum(~is_row[set_ids]) > 0
    )
    is_shared = on_both_sides[elements.member]
    element_ids = (np.cumsum(on_both_sides) - 1)[elements.member[is_shared]]
    set_ids, (chunks, offsets) = set_ids[is_shared], np.divmod(
        element_ids, _SHINGLES_PER_CHUNK
    )
    overlaps = np.zeros((is_row.sum(), (~is_row).sum()), np.int64)
    for chunk in range(chunks.max(initial=-1) + 1):
        in_chunk = chunks == chunk
        incidence = np.zeros((len(sets), offsets[in_chunk].max() + 1), np.float32)
        incidence[set_ids[in_chunk], offsets[in_chunk]] = 1
        overlaps += (incidence[is_row] @ incidence[~is_row].T).astype(np.int64)
    return overlaps


def _sketch_batch(
    similarity: SimilaritySettings, batch: pa.RecordBatch
) -> pa.RecordBatch:
    sets = _build_shingle_sets(batch["text"], similarity.shingle_words)
    return pa.record_batch(
        {
            "key": batch["key"],
            "size": [len(shingles) for shingles in sets],
            "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "registers": [
                row.tobytes() for row in sketch_sets(sets, similarity.registers)
            ],
        }
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(texts, LOWER_CASE)
    hashes = compute_rolling_hashes(words.hashes, width)
    sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= width:
            shingles = np.sort(hashes[start : start + count - width + 1])
            sets.append(shingles[is_run_start(shingles)])
        else:
            sets.append(
                compute_rolling_hashes(
                    words.hashes[start : start + count], max(count, 1)
                )
            )
    return sets
