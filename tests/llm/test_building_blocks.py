"""Tests for word hashing, message serialization and repartitioning."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlake.llm.documents import ensure_parallelism
from peerlake.llm.parcels import (
    DeltaCodec,
    VarintCodec,
    FixedWidthCodec,
    BitPackedCodec,
    MessageType,
)
from peerlake.llm.words import Words, compute_rolling_hashes
from tests.llm.corpus import windows, split_words
from tests.support import assert_same_rows

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.none() | st.text("aaaab\x00é \n\x1c", max_size=60)), st.integers(1, 4)
)
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = compute_rolling_hashes(words.hashes, width)[
        words.windows(width)[0]
    ].tolist()
    expected = [
        window for text in texts for window in windows(split_words(text), width)
    ]
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2**60), st.booleans())))
def test_message_pack_unpack_round_trip(records):
    destinations, values, flags = np.array(sorted(records), np.int64).reshape(-1, 3).T
    message_type = MessageType(
        "test",
        a=FixedWidthCodec(np.int64),
        b=VarintCodec(2),
        c=DeltaCodec(),
        d=BitPackedCodec(),
    )
    fields = {
        "a": -values,
        "b": np.column_stack([values, destinations]),
        "c": values,
        "d": flags > 0,
    }
    other_messages = MessageType("other", a=VarintCodec()).pack(
        destinations, 0, a=destinations
    )
    unpacked = message_type.unpack(
        pa.concat_tables([other_messages, message_type.pack(destinations, 7, **fields)])
    )
    assert all(
        np.array_equal(getattr(unpacked, name), expected)
        for name, expected in fields.items()
    )
    assert unpacked.sender.tolist() == [7] * len(records)


def test_repartitions_only_tables_with_few_row_groups(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for name, num_files in (("one", 1), ("many", parallelism)):
        spark.range(0, 1000, 1, num_files).write.parquet(str(tmp_path / name))
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    repartitioned_df = ensure_parallelism(single_file_df)
    assert_same_rows(repartitioned_df, single_file_df)
    assert (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count()
        == parallelism
    )
    assert ensure_parallelism(multi_file_df) is multi_file_df
