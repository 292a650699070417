"""Perplexity scoring with a hierarchical Pitman-Yor language model trained on the corpus.

In the Chinese restaurant representation, each context word has a restaurant whose customers are
the tokens that follow it. Each table in those restaurants is a customer of the shared root
restaurant, whose base distribution is uniform over the training vocabulary plus one unknown word.

The model is fully distributed. Each distinct bigram is resampled by one of the blocks it occurs in,
so a frequent word's restaurant is spread across all tasks. Between Gibbs sweeps, only three totals
per word are exchanged, through the vocabulary shards.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import (
    Groups,
    splitmix64,
    sizes_to_offsets,
    sum_segments,
    hash_to_bucket,
    sum_by_group,
)
from peerlake.llm.documents import select_id_and_text, materialize_step
from peerlake.llm.parcels import (
    BLOCK_BYTES,
    DocumentBlocks,
    VarintCodec,
    FixedWidthCodec,
    BitPackedCodec,
    MessageType,
    apply_by_destination,
    filter_messages,
)
from peerlake.llm.seating import Restaurants
from peerlake.llm.words import LOWER_CASE, Words
from peerlake.sources.scratch import materialize_with_cleanup

# End-of-text token, also used as the context of a text's first word.
_END_TOKEN = np.uint64(0)

# Indices into a word's totals after a sweep: tables in its own restaurant, tables labeled with it
# across all context restaurants (its customer count in the root), and its tables in the root.
_OPENED, _SERVED, _IN_ROOT = range(3)

_HASH_CODEC = FixedWidthCodec(np.uint64)
_PAIRS = MessageType("pairs", pair=_HASH_CODEC, count=VarintCodec())
_PAIR_COUNTS = MessageType("pair counts", count=VarintCodec(), owned=BitPackedCodec())
# A block's bigrams reference their words by index into the block vocabulary.
_BLOCK_VOCABULARY = MessageType("menu words", word=_HASH_CODEC)
_BIGRAM_COUNTS = MessageType(
    "dishes", context=VarintCodec(), word=VarintCodec(), count=VarintCodec()
)
_WORD_LOOKUPS = MessageType("questions", word=_HASH_CODEC)
_WORD_STATS = MessageType(
    "tallies",
    word=_HASH_CODEC,
    count=VarintCodec(),
    opened=VarintCodec(),
    served=VarintCodec(),
)

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    contexts: Restaurants = Restaurants(discount=0.8, strength=10.0),
    root: Restaurants = Restaurants(discount=0.7, strength=10.0),
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a bigram model on the rows that are not `held_out`, and score every row's `text`.

    Tokens are the words, with A-Z lower-cased, plus one end token; they are identified by 64-bit
    hashes. Nothing is pruned. The sampler starts with one table per bigram. Each Gibbs sweep
    resamples every context restaurant, given the root probabilities from the previous sweep, and
    then the root. A token's probability is the mean over the `samples` sweeps after `burn_in`.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `score` (log10 probability), `perplexity`, and `base_score`, the log10 probability under add-one
    smoothed word frequencies. The result depends on `seed` but not on the partitioning.

    Null text is treated as empty, so it has one token. Duplicate rows are each used in training and
    scored. Rows where `held_out` is null are held out. Without training rows, every score is 0.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("burn_in must not be negative, and samples must be at least 1")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(True))
    )
    blocks = DocumentBlocks(
        select_id_and_text(docs, is_held_out.alias("held_out")), block_bytes
    )

    def train_and_score() -> DataFrame:
        chain = _Chain(contexts, root, samples, seed, blocks.count)
        pair_counts = materialize_step(
            apply_by_destination(_aggregate_pair_counts, blocks.send(chain.count_pairs))
        )
        chain, vocabulary = _run_chain(chain, blocks, pair_counts, burn_in + samples)
        word_stats = apply_by_destination(
            chain.answer_all, blocks.send(chain.ask_words), vocabulary
        )
        return blocks.receive(
            chain.score, pair_counts, word_stats, schema=_SCORES_SCHEMA
        )

    scores = materialize_with_cleanup(docs.sparkSession, train_and_score)
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _run_chain(
    chain: "_Chain", blocks: DocumentBlocks, pair_counts: DataFrame, num_sweeps: int
) -> tuple["_Chain", DataFrame]:
    """Run the Gibbs sweeps, clean up intermediate tables, and return the chain and vocabulary."""

    def run_sweeps() -> DataFrame:
        nonlocal chain
        block_messages = materialize_step(blocks.receive(chain.write_menu, pair_counts))
        initial_stats = materialize_step(
            apply_by_destination(
                _reduce_word_stats, filter_messages(block_messages, _WORD_STATS)
            )
        )
        vocabulary = materialize_step(
            apply_by_destination(chain.seat_root, initial_stats)
        )
        chain = chain.after_sweep(vocabulary)
        for _ in range(num_sweeps):
            latest_stats = apply_by_destination(
                chain.answer_latest,
                filter_messages(block_messages, _WORD_LOOKUPS),
                vocabulary,
            )
            extra_table_stats = apply_by_destination(
                chain.seat_contexts,
                filter_messages(block_messages, _BIGRAM_COUNTS, _BLOCK_VOCABULARY),
                latest_stats,
            )
            vocabulary = materialize_step(
                apply_by_destination(
                    chain.seat_root, initial_stats, extra_table_stats, vocabulary
                )
            )
            chain = chain.after_sweep(vocabulary)
        return vocabulary

    vocabulary = materialize_with_cleanup(pair_counts.sparkSession, run_sweeps)
    return chain, vocabulary


class _Tokens:
    """The hashed tokens of a block and the bigrams they form."""

    def __init__(self, documents: pa.Table):
        words = Words(documents["text"], LOWER_CASE)
        self.hashes = np.insert(words.hashes, words.bounds[1:], _END_TOKEN)
        self.counts = words.counts + 1
        self.in_training = np.repeat(~documents["held_out"].to_numpy(), self.counts)

    def pairs(self) -> Groups:
        return Groups(_hash_bigram(np.roll(self.hashes, 1), self.hashes))


def _hash_bigram(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(context) + word)


def _aggregate_pair_counts(shard: int, parcels: pa.Table) -> pa.Table:
    """Send each block the global training counts of its bigrams, flagging those it resamples."""
    received = _PAIRS.unpack(parcels)
    pairs = Groups(received.pair)
    is_owner = np.zeros(len(received.pair), bool)
    is_owner[pairs.example] = True
    count = pairs.sum(received.count)[pairs.member]
    return _PAIR_COUNTS.pack(
        received.sender, shard, count=count, owned=is_owner & (count > 0)
    )


def _sum_word_stats(parcels: pa.Table) -> dict[str, np.ndarray]:
    received = _WORD_STATS.unpack(parcels)
    words = Groups(received.word)
    count, opened, served = map(
        words.sum, (received.count, received.opened, received.served)
    )
    return {"word": words.keys, "count": count, "opened": opened, "served": served}


def _reduce_word_stats(shard: int, parcels: pa.Table) -> pa.Table:
    totals = _sum_word_stats(parcels)
    return _WORD_STATS.pack(np.full(len(totals["word"]), shard), shard, **totals)


@dataclass(frozen=True)
class _Chain:
    """The Markov chain's settings and corpus-wide totals, with the steps that run in tasks."""

    contexts: Restaurants
    root: Restaurants
    samples: int
    seed: int
    shards: int
    train_tokens: int = 0
    distinct_words: int = 0
    # The root's customer and table counts at initialization (sweep 0) and after each sweep.
    root_totals: tuple[tuple[int, int], ...] = ()

    @property
    def next_sweep(self) -> int:
        return len(self.root_totals)

    def _history(self, num_sweeps: int) -> VarintCodec:
        """Return the codec for per-word totals over the sampled sweeps and the preceding sweep."""
        return VarintCodec(3 * min(num_sweeps, self.samples + 1))

    def _vocabulary(self, num_sweeps: int) -> MessageType:
        return MessageType(
            "vocabulary",
            word=_HASH_CODEC,
            count=VarintCodec(),
            totals=self._history(num_sweeps),
        )

    def _answers(self, num_sweeps: int) -> MessageType:
        return MessageType(
            "answers", count=VarintCodec(), totals=self._history(num_sweeps)
        )

    def after_sweep(self, vocabulary: DataFrame) -> "_Chain":
        def compute_partial_sums(batches):
            for batch in batches:
                word_stats = self._vocabulary(self.next_sweep + 1).unpack(
                    pa.table(batch)
                )
                latest = word_stats.totals[:, -3:].sum(axis=0)
                sums = (
                    word_stats.count.sum(),
                    len(word_stats.word),
                    latest[_SERVED],
                    latest[_IN_ROOT],
                )
                yield pa.record_batch([[int(value)] for value in sums], columns)

        columns = ["tokens", "words", "customers", "tables"]
        partial_sums = vocabulary.mapInArrow(
            compute_partial_sums, ", ".join(f"{name} long" for name in columns)
        )
        tokens, words, customers, tables = (
            value or 0 for value in partial_sums.groupBy().sum().first()
        )
        root_totals = (*self.root_totals, (customers, tables))
        return replace(
            self, train_tokens=tokens, distinct_words=words, root_totals=root_totals
        )

    def count_pairs(self, block: int, documents: pa.Table) -> pa.Table:
        tokens = _Tokens(documents)
        pairs = tokens.pairs()
        count = pairs.sum(tokens.in_training)
        return _PAIRS.pack(
            hash_to_bucket(pairs.keys, self.shards), block, pair=pairs.keys, count=count
        )

    def write_menu(
        self, block: int, documents: pa.Table, parcels: pa.Table
    ) -> pa.Table:
        """Count one initial table per bigram the block owns, and emit repeated ones to resample."""
        tokens = _Tokens(documents)
        pair_counts = _PAIR_COUNTS.unpack(parcels)
        words = Groups(tokens.hashes)
        positions = tokens.pairs().example[pair_counts.owned]
        count = pair_counts.count[pair_counts.owned]
        context_idx = words.member[positions - 1]
        word_idx = words.member[positions]
        initial_stats = self._tallies(
            block,
            words.keys,
            words.sum(tokens.in_training),
            context_idx,
            word_idx,
            np.ones_like(count),
        )
        is_repeated = count > 1
        required_words = Groups(
            np.concatenate([context_idx[is_repeated], word_idx[is_repeated]])
        )
        context_idx, word_idx = required_words.member.reshape(2, -1)
        bigrams = _BIGRAM_COUNTS.pack(
            np.full(len(word_idx), block),
            block,
            context=context_idx,
            word=word_idx,
            count=count[is_repeated],
        )
        word_hashes = words.keys[required_words.keys]
        block_vocabulary = _BLOCK_VOCABULARY.pack(
            np.full(len(word_hashes), block), block, word=word_hashes
        )
        return pa.concat_tables(
            [
                initial_stats,
                bigrams,
                block_vocabulary,
                self._questions(block, word_hashes),
            ]
        )

    def _questions(self, block: int, words: np.ndarray) -> pa.Table:
        return _WORD_LOOKUPS.pack(hash_to_bucket(words, self.shards), block, word=words)

    def _tallies(
        self, block, words, count, context_idx, word_idx, table_counts
    ) -> pa.Table:
        opened = sum_by_group(context_idx, table_counts, len(words))
        served = sum_by_group(word_idx, table_counts, len(words))
        nonzero_idx = np.flatnonzero(count + opened + served)
        return _WORD_STATS.pack(
            hash_to_bucket(words[nonzero_idx], self.shards),
            block,
            word=words[nonzero_idx],
            count=count[nonzero_idx],
            opened=opened[nonzero_idx],
            served=served[nonzero_idx],
        )

    def ask_words(self, block: int, documents: pa.Table) -> pa.Table:
        return self._questions(block, Groups(_Tokens(documents).hashes).keys)

    def answer_latest(self, shard: int, parcels: pa.Table) -> pa.Table:
        return self._answer(shard, parcels, 1)

    def answer_all(self, shard: int, parcels: pa.Table) -> pa.Table:
        return self._answer(shard, parcels, self.next_sweep)

    def _answer(self, shard: int, parcels: pa.Table, num_sweeps: int) -> pa.Table:
        """Look up each requested word's count and recent sweep totals; unknown words get zeros."""
        requests = _WORD_LOOKUPS.unpack(parcels)
        vocabulary = self._vocabulary(self.next_sweep).unpack(parcels)
        word_idx = pd.Index(vocabulary.word).get_indexer(requests.word)
        totals = np.pad(
            vocabulary.totals[:, -self._history(num_sweeps).width :], ((0, 1), (0, 0))
        )
        count = np.append(vocabulary.count, 0)[word_idx]
        return self._answers(num_sweeps).pack(
            requests.sender, shard, count=count, totals=totals[word_idx]
        )

    def seat_contexts(self, block: int, parcels: pa.Table) -> pa.Table:
        """Resample the block's bigram table counts, and aggregate the tables beyond the first."""
        bigrams = _BIGRAM_COUNTS.unpack(parcels)
        words = _BLOCK_VOCABULARY.unpack(parcels).word
        prev_totals = self._answers(1).unpack(parcels).totals
        table_counts = self._draw_tables(
            self.next_sweep,
            words,
            prev_totals,
            bigrams.context,
            bigrams.word,
            bigrams.count,
        )
        zero_counts = np.zeros(len(words), np.int64)
        return self._tallies(
            block, words, zero_counts, bigrams.context, bigrams.word, table_counts - 1
        )

    def seat_root(self, shard: int, parcels: pa.Table) -> pa.Table:
        """Resample the root's table counts, with the context restaurants' tables as customers."""
        word, count, opened, served = _sum_word_stats(parcels).values()
        sweep = self.next_sweep
        if sweep == 0:
            totals = np.column_stack([opened, served, np.ones_like(served)])
        else:
            total_tables = np.array([self.root_totals[-1][1]])
            new_table_weight = self.root.draw_openness(
                total_tables, self._noise(np.array([_END_TOKEN]), sweep, 2)
            )
            weight = np.repeat(new_table_weight / (self.distinct_words + 1), len(word))
            root_table_counts = self.root.draw_tables(
                served, weight, self._noise(word, sweep, 3)
            )
            history = (
                self._vocabulary(sweep).unpack(parcels).totals[:, -3 * self.samples :]
            )
            totals = np.column_stack([history, opened, served, root_table_counts])
        return self._vocabulary(sweep + 1).pack(
            np.full(len(word), shard), shard, word=word, count=count, totals=totals
        )

    def _noise(self, hashes: np.ndarray, sweep: int, stream_id: int) -> np.ndarray:
        return splitmix64(hashes, (self.seed << 32) + 4 * sweep + stream_id)

    def _root_probability(self, sweep: int, totals: np.ndarray) -> np.ndarray:
        uniform_prob = 1 / (self.distinct_words + 1)
        return self.root.predict(
            totals[:, _SERVED],
            totals[:, _IN_ROOT],
            *self.root_totals[sweep],
            uniform_prob,
        )

    def _draw_tables(
        self, sweep, words, prev_totals, context_idx, word_idx, count
    ) -> np.ndarray:
        """Sample each bigram's table count, given the word totals from the previous sweep."""
        new_table_weight = self.contexts.draw_openness(
            prev_totals[:, _OPENED], self._noise(words, sweep, 0)
        )
        weight = (
            new_table_weight[context_idx]
            * self._root_probability(sweep - 1, prev_totals)[word_idx]
        )
        noise = self._noise(_hash_bigram(words[context_idx], words[word_idx]), sweep, 1)
        return self.contexts.draw_tables(count, weight, noise)

    def score(self, block: int, documents: pa.Table, parcels: pa.Table) -> pa.Table:
        """Score a block. Sampled table counts are recomputed deterministically, not fetched."""
        tokens = _Tokens(documents)
        words = Groups(tokens.hashes)
        pairs = tokens.pairs()
        context_idx = words.member[pairs.example - 1]
        word_idx = words.member[pairs.example]
        count = _PAIR_COUNTS.unpack(parcels).count
        word_stats = self._answers(self.next_sweep).unpack(parcels)
        history = np.hsplit(word_stats.totals, self.samples + 1)
        prob_sum = np.zeros(len(count))
        for sweep, (prev_totals, totals) in enumerate(
            pairwise(history), self.next_sweep - self.samples
        ):
            table_counts = self._draw_tables(
                sweep, words.keys, prev_totals, context_idx, word_idx, count
            )
            root_prob = self._root_probability(sweep, totals)[word_idx]
            prob_sum += self.contexts.predict(
                count,
                table_counts,
                word_stats.count[context_idx],
                totals[context_idx, _OPENED],
                root_prob,
            )
        unigram_prob = (word_stats.count + 1) / (
            self.train_tokens + self.distinct_words + 1
        )
        mean_prob = prob_sum / self.samples
        offsets = sizes_to_offsets(tokens.counts)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "held_out": documents["held_out"],
                "n_tokens": tokens.counts,
                "n_known": sum_segments((word_stats.count > 0)[words.member], offsets),
                "train_tokens": np.full(len(documents), self.train_tokens),
                "base_score": sum_segments(
                    np.log10(unigram_prob)[words.member], offsets, float
                ),
                "score": sum_segments(
                    np.log10(mean_prob)[pairs.member], offsets, float
                ),
            }
        )
