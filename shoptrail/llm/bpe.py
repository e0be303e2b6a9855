"""Byte-level BPE encoding and decoding, without a shuffle.

Each task deduplicates the pre-tokens in a batch of texts and buckets them by length into padded matrices, one
pre-token per row. Each iteration merges the leftmost lowest-rank pair in every row, compacts the rows, and removes
those with no merges left.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm.batches import (
    to_binary_array,
    make_arrow_udf,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    unflatten_bytes,
)
from shoptrail.llm.pre_tokens import build_char_class_table, pre_token_offsets

NO_RANK = np.iinfo(np.int32).max
PADDING = 256
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)


class PairRankTable:
    """Open-addressing hash table mapping a pair of adjacent token ids, each below `base`, to its merge rank."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, base: int
    ):
        self.base = base
        self.bits = (3 * len(ranks) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self.keys[slots] < 0
            self.keys[slots[is_free]] = keys[is_free]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) * self.base + right).ravel()
        # Fibonacci hashing: multiply by 2**64 divided by the golden ratio and keep the top bits.
        return keys, (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NO_RANK` if the pair is not in the table."""
        keys, slots = self._locate(left, right)
        slot_keys = self.keys.take(slots)
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self.keys)
            slot_keys = self.keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self.ranks.take(slots).reshape(left.shape)


class BytePairTokenizer:
    """BPE tokenizer in which each token's id is also its merge rank. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [*(ranks[bytes([byte])] for byte in range(256)), self.size], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(self.size + 1)], pa.binary()
        )
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.pairs = PairRankTable(
            *np.array(pairs, np.int32).reshape(-1, 3).T, base=self.size + 1
        )
        self.byte_pair_ranks = self.pairs.lookup(
            *np.meshgrid(self.byte_ids, self.byte_ids, indexing="ij")
        )
        self.kinds = build_char_class_table()

    @classmethod
    def from_file(cls, path: str) -> "BytePairTokenizer":
        """Load a `.tiktoken` file with one Base64 token and its rank per line. Executors do not need access to it."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode_flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text within them."""
        data, text_offsets = flatten_bytes(texts)
        offsets = pre_token_offsets(data, text_offsets, self.kinds)
        pre_tokens = unflatten_bytes(data, offsets).dictionary_encode()
        ids, starts, counts = self._encode_pieces(pre_tokens.dictionary)
        codes = pre_tokens.indices.to_numpy()
        counts = counts.take(codes)
        return (
            ids.take(concat_ranges(starts.take(codes), counts)),
            lengths_to_offsets(counts)[np.searchsorted(offsets, text_offsets)],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.encode_flat(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = _flatten_ids(id_lists)
        data, token_offsets = flatten_bytes(
            self.tokens.take(np.where((ids >= 0) & (ids < self.size), ids, self.size))
        )
        return unflatten_bytes(data, token_offsets[offsets])

    def encode_verified(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        is_lossless = pc.equal(self.decode(ids), to_binary_array(texts))
        return pa.StructArray.from_arrays(
            [ids, is_lossless], ["token_ids", "decodes_to_text"]
        )

    def _encode_pieces(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all pre-tokens, grouped by bucket, with each pre-token's start offset and id count."""
        data, offsets = flatten_bytes(pre_tokens)
        lengths = np.diff(offsets)
        # A pre-token found in the vocabulary is emitted as one token, even if BPE merges would not produce it.
        vocab_ids = pc.index_in(pre_tokens, self.tokens).fill_null(-1).to_numpy()
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
        id_chunks = [vocab_ids[vocab_ids >= 0]]
        counts = np.ones(len(pre_tokens), np.int64)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width + 1), PADDING, np.int32)
            matrix[np.arange(width + 1) < lengths[rows, None]] = data.take(
                concat_ranges(offsets[rows], lengths[rows])
            )
            merged = self._merge_rows(matrix)
            is_token = merged < self.size
            id_chunks.append(merged[is_token])
            counts[rows] = is_token.sum(axis=1)
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            id_chunks.append(self._merge_long(pre_tokens[row].as_py()))
            counts[row] = len(id_chunks[-1])
        order = np.argsort(buckets, kind="stable")
        starts = np.empty_like(counts)
        starts[order] = lengths_to_offsets(counts[order])[:-1]
        return np.concatenate(id_chunks), starts, counts

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of bytes until no mergeable pairs remain.

        Each row ends in `PADDING`, whose id is in no pair, so flat indexing never merges across row boundaries.
        """
        merged = np.full_like(matrix, self.size)
        row_indices = np.arange(len(matrix))
        width = matrix.shape[1]
        symbols = matrix.ravel()
        ids = self.byte_ids.take(symbols)
        ranks = self.byte_pair_ranks.take(
            symbols * len(self.byte_ids) + np.roll(symbols, -1)
        )
        while len(row_indices):
            merge_pos = ranks.reshape(-1, width).argmin(axis=1) + np.arange(
                0, len(ranks), width
            )
            new_ids = ranks.take(merge_pos)
            can_merge = new_ids != NO_RANK
            finished = np.flatnonzero(~can_merge)
            active = np.flatnonzero(can_merge)
            merged[row_indices.take(finished), :width] = ids.reshape(-1, width).take(
                finished, axis=0
            )
            row_indices = row_indices.take(active)
            merge_pos = merge_pos.take(active)
            new_ids = new_ids.take(active)
            ids[merge_pos] = new_ids
            ranks[merge_pos - 1] = self.pairs.lookup(ids.take(merge_pos - 1), new_ids)
            ranks[merge_pos] = self.pairs.lookup(new_ids, ids.take(merge_pos + 2))
            keep_mask = np.repeat(can_merge, width)
            keep_mask[merge_pos + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            ids = ids.take(keep_indices)
            ranks = ranks.take(keep_indices)
            width = width - 1
        return merged

    def _merge_long(self, pre_token: bytes) -> np.ndarray:
        """Apply BPE merges to a pre-token too long for any bucket, using a heap to avoid quadratic time."""
        size = len(pre_token)
        # `ends[i]` is the end offset of the token starting at byte i, or 0 if no token starts there.
        # Heap entries pack a rank and a start offset as `rank * size + start`.
        ends = array("i", range(1, size + 2))
        prev_starts = array("i", range(-1, size))
        heap = []

        def get_pair_rank(start: int) -> int | None:
            has_pair = start >= 0 and 0 < ends[start] < size
            return (
                self.ranks.get(pre_token[start : ends[ends[start]]])
                if has_pair
                else None
            )

        def push_pair(start: int) -> None:
            if (rank := get_pair_rank(start)) is not None:
                heapq.heappush(heap, rank * size + start)

        for start in range(size):
            push_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if get_pair_rank(start) == rank:
                middle, end = ends[start], ends[ends[start]]
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return np.fromiter(
            (
                self.ranks[pre_token[start:end]]
                for start, end in enumerate(ends[:-1])
                if end
            ),
            np.int32,
        )


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )


def _pack(id_lists: pa.Array) -> pa.Array:
    ids, offsets = _flatten_ids(id_lists)
    return unflatten_bytes(ids.astype("<u4").view(np.uint8), 4 * offsets)


def pack_token_ids(ids: Column | str) -> Column:
    """Serialize an array of token ids as little-endian uint32 bytes, treating a null array as empty."""
    return make_arrow_udf(_pack, "binary")(ids)


def encode_documents(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, replacing any existing columns with those names.

    Texts are never truncated, and special-token strings are encoded as ordinary text. Null or empty texts produce
    no ids. Rows are encoded independently, so duplicates are preserved and other columns may hold any values.
    """
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every downstream Python UDF that reads the ids.
    encode_udf = make_arrow_udf(tokenizer.encode, "array<int>").asNondeterministic()
    return docs.withColumn("token_ids", encode_udf(text_column)).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode_documents(
    docs: DataFrame, tokenizer: BytePairTokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, replacing any existing column with that name.

    Null arrays, null ids and out-of-vocabulary ids (such as separators) decode to empty bytes.
    """
    return docs.withColumn(
        "decoded", make_arrow_udf(tokenizer.decode, "binary")(ids_column)
    )


def encode_and_verify(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_column: str = "text"
) -> DataFrame:
    """Encode like `encode_documents` and add `decodes_to_text`, a round-trip check computed in the same UDF."""
    encode_udf = make_arrow_udf(
        tokenizer.encode_verified, "token_ids array<int>, decodes_to_text boolean"
    )
    output_columns = {
        name: col("token_ids")[name] for name in ("token_ids", "decodes_to_text")
    }
    output_columns["n_tokens"] = F.size(output_columns["token_ids"]).cast("long")
    return docs.withColumn("token_ids", encode_udf(text_column)).withColumns(
        output_columns
    )
