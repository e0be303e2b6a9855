"""Count unigram tokenizer tokens without materializing them and without a shuffle.

Each task builds a trie from the distinct pre-tokens in a batch of texts. The best segmentation of a prefix does not
depend on what follows, so each node's Viterbi forward score is computed once for all pre-tokens sharing that prefix.
A pre-token's terminal node holds its token count, and a text's count is the sum over its pre-tokens.
"""

import math
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.llm.batches import (
    to_binary_array,
    make_arrow_udf,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    unflatten_bytes,
)

SPACE_MARKER = "▁"
FALLBACK_PENALTY = 10.0
# Costs are negative log probabilities in fixed point (millionths), so sums are exact in any order.
COST_SCALE = 1_000_000
# A forward score packs the token count into these low bits and the cost above them, so min() breaks ties by count.
COUNT_BITS = 32


class Trie(NamedTuple):
    """A trie stored in depth-first order, so a node's parent is the closest preceding node one level up."""

    depths: np.ndarray
    edges: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of_sorted(cls, words: pa.Array) -> "Trie":
        """Build a trie from distinct, non-empty words sorted in byte order.

        Each word adds nodes only for the bytes after its common prefix with the previous word.
        """
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        depths = concat_ranges(np.ones_like(lengths), lengths)
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        cumulative_mismatches = lengths_to_offsets(
            (depths > prev_lengths)
            | (data != data[np.arange(len(data)) - prev_lengths])
        )
        is_new = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )
        return cls(
            depths[is_new], data[is_new], lengths_to_offsets(is_new)[offsets[1:]] - 1
        )


class UnigramModel:
    """Pieces and their log probabilities, with byte fallback. Fallback bytes score lower than any piece."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        fallback_score = min(log_probabilities.values(), default=0.0) - FALLBACK_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)}
        scores |= {
            piece.replace(SPACE_MARKER, " ").encode(): score
            for piece, score in log_probabilities.items()
        }
        self.costs = {
            piece: round(-score * COST_SCALE)
            for piece, score in scores.items()
            if piece
        }

        transitions = {
            piece: (len(piece), (cost << COUNT_BITS) + 1)
            for piece, cost in self.costs.items()
        }
        prefixes = {
            piece[:end] for piece in transitions for end in range(1, len(piece) + 1)
        }
        # Map each piece prefix to the length and score of every piece that is a suffix of it.
        self.endings = {
            prefix: [
                transitions[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in transitions
            ]
            for prefix in prefixes
        }
        self.is_spanned = np.zeros(1 << 16, bool)
        self.is_spanned[
            [
                first << 8 | second
                for piece in transitions
                for first, second in zip(piece, piece[1:])
            ]
        ] = True

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load the pieces of a SentencePiece model. Executors do not need access to the file.

        BPE models store ranks as scores, so their ranks are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_piece_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_piece_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = list(
                enumerate(sorted(scores, key=scores.get, reverse=True), start=1)
            )
            harmonic_sum = sum(1 / rank for rank, _ in ranked_pieces)
            scores = {
                piece: -math.log(rank * harmonic_sum) for rank, piece in ranked_pieces
            }
        return cls(scores)

    def terminal_scores(self, trie: Trie) -> np.ndarray:
        """Return the cost and token count of the best segmentation at each terminal node."""
        num_levels = int(trie.depths.max(initial=0)) + 1
        forward_scores = [0] * num_levels
        matched_suffixes = [b""] * num_levels
        endings = self.endings
        single_bytes = [bytes([byte]) for byte in range(256)]
        nodes = zip(memoryview(trie.depths), memoryview(trie.edges))
        results = []
        for num_new_nodes in np.diff(trie.terminals, prepend=-1).tolist():
            for depth, edge in islice(nodes, num_new_nodes):
                suffix = matched_suffixes[depth - 1] + single_bytes[edge]
                while suffix not in endings:
                    suffix = suffix[1:]
                matched_suffixes[depth] = suffix
                forward_scores[depth] = best_score = min(
                    [
                        forward_scores[depth - length] + score
                        for length, score in endings[suffix]
                    ]
                )
            results.extend(divmod(best_score, 1 << COUNT_BITS))
        return np.array(results, np.int64).reshape(-1, 2)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `n_tokens` and `log_probability` for each text."""
        texts = pc.replace_substring(to_binary_array(texts), SPACE_MARKER, " ")
        texts = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, text_offsets = flatten_bytes(texts)
        # Split pre-tokens only between bytes that are never adjacent in a piece, so no segmentation is ruled out.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_spanned[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        pre_token_offsets = np.flatnonzero(is_boundary)

        pre_tokens = unflatten_bytes(data, pre_token_offsets).dictionary_encode()
        sort_indices = pc.array_sort_indices(pre_tokens.dictionary)
        scores = np.empty((len(sort_indices), 2), np.int64)
        scores[sort_indices.to_numpy()] = self.terminal_scores(
            Trie.of_sorted(pre_tokens.dictionary.take(sort_indices))
        )
        codes = pre_tokens.indices.to_numpy()
        first_pre_token_indices = np.searchsorted(pre_token_offsets, text_offsets)
        costs, counts = (
            np.diff(lengths_to_offsets(column[codes])[first_pre_token_indices])
            for column in scores.T
        )
        return pa.StructArray.from_arrays(
            [counts, -costs / COST_SCALE], ["n_tokens", "log_probability"]
        )


def count_tokens(
    docs: DataFrame, model: UnigramModel, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `log_probability` for the most likely segmentation, overwriting those columns if present.

    As in SentencePiece, a space is prepended to the text; no other normalization is applied. Ties go to the
    segmentation with the fewest tokens. Null or empty text has no tokens and a log probability of 0. Texts are
    never truncated, duplicate rows are preserved, and only `text_column` is read.
    """
    count_udf = make_arrow_udf(model.count, "n_tokens long, log_probability double")
    counted_df = docs.withColumn("n_tokens", count_udf(text_column))
    return counted_df.withColumns(
        {name: col("n_tokens")[name] for name in ("n_tokens", "log_probability")}
    )
