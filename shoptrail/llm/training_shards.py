"""Store token ids in training order, so a trainer can read sequentially and resume from any position.

Documents are sorted by id, each followed by a separator, and concatenated into one token stream that is split into
fixed-length sequences. A keyed permutation assigns each sequence a slot. Each range of slots goes to one task, which
writes it as flat files of little-endian ids, so a slot's file and byte offset can be computed from its index alone.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    least,
    length,
    lit,
    spark_partition_id,
    xxhash64,
)

from shoptrail.llm.batches import (
    MAX_BATCH_BYTES,
    make_arrow_udf,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    unflatten_bytes,
)
from shoptrail.llm.bpe import BytePairTokenizer
from shoptrail.llm.documents import releasing_shuffles, checkpoint_stage
from shoptrail.llm.permutation import FeistelPermutation
from shoptrail.session import get_shuffle_partitions
from shoptrail.sources import storage

LAYOUT_FILE = "layout.json"

RecordBatches = Iterator[pa.RecordBatch]


def _write_atomically(uri: str, chunks: Iterable[bytes]) -> None:
    """Write to a unique temporary file and rename it, so a failed task never leaves a partial file at `uri`."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    tmp_path = f"{path}.{uuid4().hex}.draft"
    with file_system.open_output_stream(tmp_path, buffer_size=1 << 20) as file:
        for chunk in chunks:
            file.write(chunk)
    file_system.move(tmp_path, path)


@dataclass(frozen=True)
class ShardSet:
    """Location and layout of the shard files for one training order. `folder` is a URI or an absolute path."""

    folder: str
    attempt: str
    key: str
    dtype: str
    separator: int
    sequence_length: int
    sequences_per_shard: int
    n_tokens: int

    @classmethod
    def open(cls, folder: str) -> "ShardSet":
        file_system, path = FileSystem.from_uri(f"{folder}/{LAYOUT_FILE}")
        with file_system.open_input_stream(path) as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation whose `forward` maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def file(self, shard: int) -> str:
        return f"{self.folder}/{self.attempt}/shard-{shard:07d}.bin"

    def batches(
        self, batch_size: int, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Read slots [`start`, `stop`), yielding each batch's first slot and up to `batch_size` sequences of a file."""
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard, row_offset = divmod(start, self.sequences_per_shard)
            end = min(stop, (shard + 1) * self.sequences_per_shard)
            file_system, path = FileSystem.from_uri(self.file(shard))
            with file_system.open_input_file(path) as file:
                file.seek(row_offset * self.stride)
                for slot in range(start, end, batch_size):
                    data = file.read(min(batch_size, end - slot) * self.stride)
                    yield slot, np.frombuffer(data, self.dtype).reshape(
                        -1, self.sequence_length
                    )
            start = end


def _with_offsets(batches: RecordBatches) -> RecordBatches:
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_offsets(batch["size"].to_numpy())
        next_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))


def _build_token_stream(
    texts_df: DataFrame, tokenizer: BytePairTokenizer, dtype: np.dtype
) -> DataFrame:
    """Return each document's packed `tokens`, with their byte `size` and `offset` within their partition (`part`)."""

    def pack_tokens(batch: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode_flat(batch)
        ids = np.insert(ids.astype(dtype), offsets[1:], tokenizer.size)
        return unflatten_bytes(
            ids.view(np.uint8), (offsets + np.arange(len(offsets))) * ids.itemsize
        )

    sort_keys = asc_nulls_last("id"), "content"
    sorted_df = (
        texts_df.withColumn("content", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    packed_df = sorted_df.select(
        make_arrow_udf(pack_tokens, "binary")("text").alias("tokens")
    )
    sized_df = packed_df.select(
        "tokens", length("tokens").alias("size"), spark_partition_id().alias("part")
    )
    return sized_df.mapInArrow(
        _with_offsets, "tokens binary, size int, part int, offset long"
    )


def _split_into_fragments(
    shards: ShardSet, part_starts: np.ndarray, wave: range, batches: RecordBatches
) -> RecordBatches:
    """Split documents at sequence boundaries and yield this wave's fragments with their shard byte offset (`place`)."""
    stride = shards.stride
    for batch in batches:
        data, offsets = flatten_bytes(batch["tokens"])
        doc_starts = part_starts[batch["part"].to_numpy()] + batch["offset"].to_numpy()
        fragment_counts = (
            (doc_starts + np.diff(offsets) - 1) // stride - doc_starts // stride + 1
        )
        sequence_ids = concat_ranges(doc_starts // stride, fragment_counts)
        fragment_starts = np.maximum(
            sequence_ids * stride, np.repeat(doc_starts, fragment_counts)
        )
        fragments = unflatten_bytes(
            data,
            np.append(
                fragment_starts + np.repeat(offsets[:-1] - doc_starts, fragment_counts),
                len(data),
            ),
        )
        shard, row = np.divmod(
            shards.order.forward(sequence_ids), shards.sequences_per_shard
        )
        fragment_batch = pa.record_batch(
            {
                "shard": shard,
                "place": row * stride + fragment_starts % stride,
                "tokens": fragments,
            }
        )
        yield fragment_batch.filter((shard >= wave.start) & (shard < wave.stop))


def _write_shard_files(shards: ShardSet, batches: RecordBatches) -> RecordBatches:
    """Stream sorted fragments to their shard files and yield the token bytes written per file, excluding padding."""
    padding = np.full(shards.sequence_length, shards.separator, shards.dtype).tobytes()

    def iter_chunks(
        shard: int, fragments: Iterable[dict], fragment_sizes: list[int]
    ) -> Iterator[bytes]:
        bytes_written = 0
        for fragment in fragments:
            yield padding[: fragment["place"] - bytes_written] + fragment["tokens"]
            bytes_written = fragment["place"] + len(fragment["tokens"])
            fragment_sizes.append(len(fragment["tokens"]))
        num_sequences = min(
            shards.sequences_per_shard,
            shards.n_sequences - shard * shards.sequences_per_shard,
        )
        yield padding[: num_sequences * shards.stride - bytes_written]

    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, fragments in groupby(rows, lambda row: row["shard"]):
        fragment_sizes = []
        _write_atomically(
            shards.file(shard), iter_chunks(shard, fragments, fragment_sizes)
        )
        yield pa.record_batch({"size": [sum(fragment_sizes)]})


def write_training_shards(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    output_dir: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 16384,
    waves: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ShardSet:
    """Tokenize all documents and write them to `output_dir` in the shuffled order determined by `key`.

    The separator is the first id after the vocabulary, and also pads the last sequence. Null or empty text produces
    only a separator. Null ids sort last, ties on id are broken by text hash, and duplicate rows are preserved. Only
    the id and text columns are read, and empty input produces no shards. The output bytes depend only on the rows
    and parameters, not on the partitioning.

    To limit disk usage, shards are written in up to `waves` passes; each scans all tokens but shuffles only its own.
    `layout.json` is written last, and a directory that already contains it is rejected. A retry after an interrupted
    run writes to a new attempt directory next to the old one.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    if storage.exists(spark, f"{output_dir}/{LAYOUT_FILE}"):
        raise FileExistsError(f"{output_dir} already holds training shards")
    dtype = np.dtype("<u2" if tokenizer.size < 1 << 16 else "<u4")
    texts_df = docs.select(id_column, text_column).toDF("id", "text")
    tokens_df = checkpoint_stage(
        _build_token_stream(texts_df, tokenizer, dtype), "token-stream"
    )
    part_sizes = dict(tokens_df.groupBy("part").sum("size").collect())
    part_starts = lengths_to_offsets(
        np.array(
            [part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)]
        )
    )
    total_bytes = int(part_starts[-1])
    shards = ShardSet(
        folder=storage.to_qualified_uri(spark, output_dir),
        attempt=f"attempt-{uuid4().hex}",
        key=key,
        dtype=dtype.str,
        separator=tokenizer.size,
        sequence_length=sequence_length,
        sequences_per_shard=sequences_per_shard,
        n_tokens=total_bytes // dtype.itemsize,
    )

    bytes_written = 0
    shards_per_wave = max(1, -(-shards.n_shards // waves))
    for first_shard in range(0, shards.n_shards, shards_per_wave):
        wave = range(first_shard, min(first_shard + shards_per_wave, shards.n_shards))
        num_partitions = min(len(wave), get_shuffle_partitions(spark))
        fragments_df = tokens_df.mapInArrow(
            partial(_split_into_fragments, shards, part_starts, wave),
            "shard long, place long, tokens binary",
        )
        # Slots are contiguous, so partition ranges can be computed directly, avoiding an extra sampling pass.
        partitioned_df = fragments_df.repartitionById(
            num_partitions,
            expr(f"int((shard - {first_shard}) * {num_partitions} DIV {len(wave)})"),
        )
        write_stats_df = partitioned_df.sortWithinPartitions(
            "shard", "place"
        ).mapInArrow(partial(_write_shard_files, shards), "size long")
        with releasing_shuffles(spark):
            bytes_written += write_stats_df.agg(F.sum("size")).first()[0]
    if bytes_written != total_bytes:
        raise RuntimeError(f"the shards got {bytes_written} of {total_bytes} bytes")
    _write_atomically(
        f"{shards.folder}/{LAYOUT_FILE}",
        [json.dumps(asdict(shards), indent=2).encode()],
    )
    return shards


def _read_shard_batches(
    shards: ShardSet, start: int, batches: RecordBatches
) -> RecordBatches:
    batch_size = max(1, MAX_BATCH_BYTES // shards.stride)
    slots_per_shard = shards.sequences_per_shard
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        for first_slot, ids in shards.batches(
            batch_size,
            max(start, shard * slots_per_shard),
            (shard + 1) * slots_per_shard,
        ):
            slots = np.arange(first_slot, first_slot + len(ids))
            tokens = unflatten_bytes(
                ids.reshape(-1).view(np.uint8), np.arange(len(ids) + 1) * shards.stride
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "sequence": shards.order.backward(slots),
                    "tokens": tokens,
                }
            )


def read_sequences(spark: SparkSession, shards: ShardSet, start: int = 0) -> DataFrame:
    """Read one row per `slot`, beginning at `start`.

    Each row also has its `shard`, `byte_offset`, `sequence` index, `n_tokens` (excluding padding) and `tokens`.
    """
    first_shard = min(start // shards.sequences_per_shard, shards.n_shards)
    shard_ids_df = spark.range(
        first_shard,
        shards.n_shards,
        numPartitions=max(1, shards.n_shards - first_shard),
    )
    remaining_tokens = lit(shards.n_tokens) - col("sequence") * shards.sequence_length
    return shard_ids_df.mapInArrow(
        partial(_read_shard_batches, shards, start),
        "slot long, sequence long, tokens binary",
    ).select(
        "slot",
        expr(f"slot DIV {shards.sequences_per_shard}").alias("shard"),
        (col("slot") % shards.sequences_per_shard * shards.stride).alias("byte_offset"),
        "sequence",
        least(remaining_tokens, lit(shards.sequence_length)).alias("n_tokens"),
        "tokens",
    )
