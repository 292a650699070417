"""Cross-document passage deduplication with a count-min sketch prefilter."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from peerlake.llm.arrays import (
    Groups,
    window_coverage_mask,
    splitmix64,
    sum_segments,
    hash_to_bucket,
    is_run_start,
)
from peerlake.llm.documents import select_id_and_text
from peerlake.llm.parcels import (
    BLOCK_BYTES,
    DeltaCodec,
    DocumentBlocks,
    FixedWidthCodec,
    BitPackedCodec,
    MessageType,
    apply_by_destination,
)
from peerlake.llm.words import Words, compute_rolling_hashes

_COUNTERS = MessageType("counters", cell=DeltaCodec(), twice=BitPackedCodec())
_ESTIMATES = MessageType("estimates", twice=BitPackedCodec())
_CANDIDATES = MessageType(
    "candidates",
    high=FixedWidthCodec(np.uint64),
    low=FixedWidthCodec(np.uint32),
    doc_id=FixedWidthCodec(np.int64),
    window=DeltaCodec(),
)
_DUPLICATE_WINDOWS = MessageType("seen earlier", window=DeltaCodec())
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    sketch_depth: int = 2,
    counters_per_byte: float = 0.6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_words`, `n_removed` and the remaining `text` for each row. Windows are
    matched case-sensitively on the original input; whitespace between retained words is preserved.

    1. Each document block counts its windows in a count-min sketch whose counters saturate at two.
       The sketch has `counters_per_byte` columns per corpus byte, so it is equally selective at any
       scale. It is never collected: it is shuffled in sparse form and merged per shard.
    2. Only windows with a merged estimate of two are shuffled, deduplicated per block, and grouped
       by a 96-bit fingerprint within their shard. The sketch never underestimates, so there are no
       false negatives.
    3. Each block removes the windows confirmed to occur in an earlier document.

    Null or empty text has no words and is returned unchanged, as is text shorter than a window.
    Repeats within a document are kept. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. A null id is treated as the largest.
    """
    if window_words < 1 or sketch_depth < 1:
        raise ValueError("window_words and sketch_depth must be at least 1")
    blocks = DocumentBlocks(select_id_and_text(docs), block_bytes)
    sketch_width = int(counters_per_byte * blocks.total_bytes / blocks.count) + 1
    job = _DeduplicationPasses(window_words, blocks.count, sketch_depth, sketch_width)
    estimates = apply_by_destination(job.merge_sketches, blocks.send(job.sketch))
    duplicates = apply_by_destination(
        _find_duplicate_windows, blocks.receive(job.pick_candidates, estimates)
    )
    return blocks.receive(
        job.cut,
        duplicates,
        schema="doc_id long, n_words long, n_removed long, text string",
    )


class _Windows:
    """The fingerprinted word windows of a block, ordered by document id."""

    def __init__(self, documents: pa.Table, width: int, num_shards: int):
        self.words = Words(documents["text"])
        self.first_word, doc_indices = self.words.windows(width)
        self.doc_id = documents["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[doc_indices]
        self.high = compute_rolling_hashes(self.words.hashes, width)[self.first_word]
        second_hash = compute_rolling_hashes(splitmix64(self.words.hashes), width)[
            self.first_word
        ]
        self.low = second_hash.astype(np.uint32)
        self.shard = hash_to_bucket(second_hash, num_shards)


@dataclass(frozen=True)
class _DeduplicationPasses:
    """The steps that run on executors. Each sketch shard has `depth` rows of `width` counters."""

    window_words: int
    shards: int
    depth: int
    width: int

    def _cells(self, windows: _Windows) -> np.ndarray:
        """Return each window's counter index in every sketch row, concatenated row by row."""
        return np.concatenate(
            [
                (windows.shard * self.depth + row) * self.width
                + hash_to_bucket(splitmix64(windows.high, row), self.width)
                for row in range(self.depth)
            ]
        )

    def sketch(self, block_id: int, documents: pa.Table) -> pa.Table:
        cells = self._cells(_Windows(documents, self.window_words, self.shards))
        cells, counts = np.unique(cells, return_counts=True)
        shard, cell = np.divmod(cells, self.depth * self.width)
        return _COUNTERS.pack(shard, block_id, cell=cell, twice=counts > 1)

    def merge_sketches(self, shard: int, parcels: pa.Table) -> pa.Table:
        counters = _COUNTERS.unpack(parcels)
        merged = np.zeros(self.depth * self.width, np.uint32)
        np.add.at(merged, counters.cell, counters.twice + np.uint32(1))
        return _ESTIMATES.pack(counters.sender, shard, twice=merged[counters.cell] > 1)

    def pick_candidates(
        self, block_id: int, documents: pa.Table, parcels: pa.Table
    ) -> pa.Table:
        windows = _Windows(documents, self.window_words, self.shards)
        is_saturated = _ESTIMATES.unpack(parcels).twice[
            Groups(self._cells(windows)).member
        ]
        candidates = np.flatnonzero(is_saturated.reshape(self.depth, -1).all(axis=0))
        candidates = candidates[
            _group_fingerprints(windows.high[candidates], windows.low[candidates])[1]
        ]
        candidates = candidates[np.argsort(windows.shard[candidates], kind="stable")]
        return _CANDIDATES.pack(
            windows.shard[candidates],
            block_id,
            high=windows.high[candidates],
            low=windows.low[candidates],
            doc_id=windows.doc_id[candidates],
            window=candidates,
        )

    def cut(self, block_id: int, documents: pa.Table, parcels: pa.Table) -> pa.Table:
        windows = _Windows(documents, self.window_words, self.shards)
        group_ids, first_indices = _group_fingerprints(windows.high, windows.low)
        in_other_block = np.zeros(len(first_indices), bool)
        in_other_block[group_ids[_DUPLICATE_WINDOWS.unpack(parcels).window]] = True
        is_duplicate = in_other_block[group_ids] | (
            windows.doc_id[first_indices][group_ids] < windows.doc_id
        )
        words = windows.words
        is_removed = window_coverage_mask(
            windows.first_word[is_duplicate], self.window_words, len(words.starts)
        )
        n_removed = sum_segments(is_removed, words.bounds)
        texts = list(words.texts)
        for doc_index in np.flatnonzero(n_removed):
            texts[doc_index] = _remove_words(words, doc_index, is_removed)
        is_null = documents["text"].is_null().to_numpy()
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "text": pa.array(texts, pa.binary(), mask=is_null).view(pa.string()),
            }
        )


def _find_duplicate_windows(shard: int, parcels: pa.Table) -> pa.Table:
    candidates = _CANDIDATES.unpack(parcels)
    group_ids, first_indices = _group_fingerprints(candidates.high, candidates.low)
    min_doc_ids = candidates.doc_id[first_indices]
    np.minimum.at(min_doc_ids, group_ids, candidates.doc_id)
    is_duplicate = candidates.doc_id > min_doc_ids[group_ids]
    return _DUPLICATE_WINDOWS.pack(
        candidates.sender[is_duplicate], shard, window=candidates.window[is_duplicate]
    )


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's group id and the index of each group's first occurrence."""
    group_ids = pd.factorize(pd.factorize(high)[0] << 32 | low)[0]
    return group_ids, np.flatnonzero(is_run_start(np.maximum.accumulate(group_ids)))


def _remove_words(words: Words, doc_index: int, is_removed: np.ndarray) -> bytes:
    """Return a document's text without the flagged words and their trailing whitespace."""
    doc_slice = slice(words.bounds[doc_index], words.bounds[doc_index + 1])
    content = words.texts[doc_index]
    starts = np.append(
        words.starts[doc_slice] - words.text_bounds[doc_index], len(content)
    )
    bounds = [
        0,
        *starts[np.diff(is_removed[doc_slice], prepend=False, append=False)],
        len(content),
    ]
    return b"".join(content[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
