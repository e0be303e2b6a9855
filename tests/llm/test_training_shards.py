"""Tests that training shards contain every token exactly once, in an order determined only by the shuffle key."""

from pathlib import Path

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.permutation import FeistelPermutation
from shoptrail.llm.training_shards import (
    ShardSet,
    read_sequences,
    write_training_shards,
)
from shoptrail.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_with_clashing_columns,
    make_documents,
    make_random_texts,
)

ROWS = list(enumerate(make_random_texts(["one ", "two, ", "drei\n"], 200, 60)))


def read_in_slot_order(shards, start=0):
    return np.concatenate([token_ids for _, token_ids in shards.batches(7, start)])


def read_texts_in_stream_order(shards):
    stream = read_in_slot_order(shards)[
        shards.order.forward(np.arange(shards.n_sequences))
    ].ravel()
    assert (stream[shards.n_tokens :] == shards.separator).all()
    separator_positions = np.flatnonzero(stream[: shards.n_tokens] == shards.separator)
    return [
        token_ids[:-1].tolist()
        for token_ids in np.split(stream, separator_positions + 1)[:-1]
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(count):
    permutation = FeistelPermutation(count, "key")
    indices = np.arange(count)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)


def test_permutation_is_uncorrelated_across_adjacent_indices_and_keys():
    slots_a, slots_b = (
        FeistelPermutation(10**12, key).forward(np.arange(20_000)) for key in "ab"
    )
    assert (
        abs(np.corrcoef(slots_a[1:], slots_a[:-1])[0, 1]) < 0.03
        and abs(np.corrcoef(slots_a, slots_b)[0, 1]) < 0.03
    )


def test_shards_are_independent_of_partitioning_and_reads_can_resume(
    spark, tmp_path, tokenizer, expected_ids
):
    def write_shards(name, partitions, waves):
        docs = make_documents(spark, ROWS, partitions)
        write_training_shards(
            docs, tokenizer, f"{tmp_path}/{name}", "key", 16, 50, waves
        )
        return ShardSet.open(f"{tmp_path}/{name}")

    shards = write_shards("one", 1, waves=1)
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert np.array_equal(
            read_in_slot_order(write_shards("other one", 7, waves=3)),
            read_in_slot_order(shards),
        )
    assert read_texts_in_stream_order(shards) == [
        expected_ids(text) for _, text in ROWS
    ]
    assert {
        Path(shards.file(shard)).stat().st_size for shard in range(shards.n_shards - 1)
    } == {50 * 16 * 2}

    remaining_sequences = read_in_slot_order(shards)[123:]
    assert np.array_equal(read_in_slot_order(shards, 123), remaining_sequences)
    assert (
        b"".join(
            row.tokens for row in sorted(read_sequences(spark, shards, 123).collect())
        )
        == remaining_sequences.tobytes()
    )
    with pytest.raises(FileExistsError):
        write_shards("one", 1, waves=1)


def test_sample_round_trips_through_shards(
    spark, medium_data, tmp_path, sample_rows, expected_ids
):
    rows = queries.training_sequences(spark, medium_data, str(tmp_path)).collect()
    expected = [expected_ids(text) for _, text in sorted(sample_rows)]
    assert read_texts_in_stream_order(ShardSet.open(str(tmp_path))) == expected
    assert (
        sorted(row.slot for row in rows)
        == sorted(row.sequence for row in rows)
        == list(range(len(rows)))
    )
    assert sum(row.n_tokens for row in rows) == sum(
        len(token_ids) + 1 for token_ids in expected
    )


def test_handles_edge_case_rows_and_clashing_columns(
    spark, tmp_path, tokenizer, expected_ids
):
    shards = write_training_shards(
        make_documents_with_clashing_columns(spark, EDGE_CASE_ROWS, "tokens", "part"),
        tokenizer,
        str(tmp_path),
        "key",
    )
    assert sorted(read_texts_in_stream_order(shards)) == sorted(
        expected_ids(text) for _, text in EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark, tmp_path, tokenizer):
    shards = write_training_shards(
        make_documents(spark, []), tokenizer, str(tmp_path), "key"
    )
    assert shards.n_shards == 0 and read_sequences(spark, shards).collect() == []
