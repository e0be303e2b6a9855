"""Detect benchmark questions and answers in training documents without shuffling the documents.

Texts are normalised to lower-case, space-delimited words. Every word n-gram of every benchmark text is added to an
Aho-Corasick automaton, which finds all occurrences in a single scan of a document. The matches are then mapped
back to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shoptrail.llm.batches import to_binary_array, make_arrow_udf, lengths_to_offsets
from shoptrail.llm.documents import checkpoint_stage

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)
# Lower-case ASCII letters, preserve digits and non-ASCII bytes, and map every other byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def _join_and_pad_words(words: Sequence[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in `mask`."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _merge_word_spans(
    normalized: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[dict[str, int]]:
    """Merge word ranges into spans with code point offsets. Normalisation preserves the original text's offsets."""
    data = np.frombuffer(normalized, np.uint8)
    word_starts, word_ends = _runs(data != 0x20)
    num_bins = len(word_starts) + 1
    starts, ends = _runs(
        np.cumsum(
            np.bincount(starts, minlength=num_bins)
            - np.bincount(ends, minlength=num_bins)
        )
        > 0
    )
    code_points = lengths_to_offsets(data >> 6 != 0b10)
    spans = np.column_stack(
        [
            code_points[word_starts[starts]],
            code_points[word_ends[ends - 1]],
            starts,
            ends,
        ]
    )
    return [dict(zip(_SPAN_TYPE.names, span)) for span in spans.tolist()]


@dataclass
class _ContaminationScanner:
    """Match documents against one chunk of a benchmark.

    Only the benchmark texts are serialised to a task, which builds the much larger automaton lazily.
    """

    items: list[tuple[str | None, bytes]]
    window: int
    automaton: ahocorasick.Automaton | None = None
    patterns: list[tuple[int, set[str]]] = field(default_factory=list)

    def _build(self) -> None:
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in self.items:
            words = text.translate(_NORMALIZATION_TABLE).split()
            for start in range(max(len(words) - self.window + 1, bool(words))):
                item_ids_by_pattern[
                    _join_and_pad_words(words[start : start + self.window])
                ].add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, (pattern, item_ids) in enumerate(item_ids_by_pattern.items()):
            self.automaton.add_word(pattern.decode("latin-1"), pattern_id)
            self.patterns.append((pattern.count(b" ") - 1, item_ids - {None}))
        self.automaton.make_automaton()

    def _finding(self, text: bytes, previous_result: dict | None) -> dict:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        padded = _join_and_pad_words(words)
        result = previous_result or {
            "n_words": len(words),
            "n_hit": 0,
            "item_ids": [],
            "spans": [],
        }
        matches = (
            list(self.automaton.iter(padded.decode("latin-1"))) if self.patterns else []
        )
        if not matches:
            return result
        end_offsets, pattern_ids = zip(*matches)
        ends = np.searchsorted(
            np.flatnonzero(np.frombuffer(padded, np.uint8) == 0x20), end_offsets
        )
        word_ranges = [
            (end - self.patterns[pattern_id][0], end)
            for end, pattern_id in zip(ends.tolist(), pattern_ids)
        ]
        word_ranges += [
            (span["first_word"], span["end_word"]) for span in result["spans"]
        ]
        spans = _merge_word_spans(normalized, *np.array(word_ranges).T)
        item_ids = set(result["item_ids"]).union(
            *(self.patterns[pattern_id][1] for pattern_id in set(pattern_ids))
        )
        n_hit = sum(span["end_word"] - span["first_word"] for span in spans)
        return result | {"n_hit": n_hit, "item_ids": sorted(item_ids), "spans": spans}

    def scan(self, texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        """Scan each text and merge its matches with the results from previous benchmark chunks."""
        if self.automaton is None:
            self._build()
        return pa.array(
            map(
                self._finding,
                to_binary_array(texts).to_pylist(),
                previous_results.to_pylist(),
            ),
            _SCAN_RESULT_TYPE,
        )


@dataclass(frozen=True)
class Benchmark:
    """A set of test items, each with an id and one or more texts, such as a question and its answer.

    Texts are matched as n-grams of `window` consecutive words; a text with fewer words, but at least one, is a
    single n-gram. Rows with the same id form one item. An item with a null id still matches, but is omitted from
    `item_ids`.

    An automaton uses about 600 bytes of task memory per byte of text. A benchmark with more than `max_bytes` of
    text is split into chunks of about that size, and the documents are scanned once per chunk.
    """

    items: DataFrame
    id_column: str = "item_id"
    text_columns: Sequence[str] = ("text",)
    window: int = 10
    max_bytes: int = 1 << 20

    def scanners(self) -> Iterator[_ContaminationScanner]:
        texts_df = self.items.select(
            col(self.id_column).cast("string").alias("item"),
            explode(array(*self.text_columns)).alias("text"),
        )
        texts_df = (
            texts_df.where(col("text").isNotNull())
            .select("item", col("text").cast("binary"))
            .distinct()
        )
        num_chunks = max(
            1,
            -(-(texts_df.agg(F.sum(length("text"))).first()[0] or 0) // self.max_bytes),
        )
        for chunk_index in range(num_chunks):
            rows = texts_df.where(
                pmod(xxhash64("item", "text"), lit(num_chunks)) == chunk_index
            ).collect()
            yield _ContaminationScanner(
                [(item_id, bytes(text)) for item_id, text in rows], self.window
            )


def _scan_documents(
    docs: DataFrame, benchmark: Benchmark, text_column: str
) -> DataFrame:
    """Return each document as a `row` struct, with its scan result in `finding`."""
    result_type = from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    scanned_df = docs.select(
        struct("*").alias("row"), lit(None).cast(result_type).alias("finding")
    )
    for chunk_index, scanner in enumerate(benchmark.scanners()):
        scanned_df = (
            checkpoint_stage(scanned_df, "partly-scanned")
            if chunk_index
            else scanned_df
        )
        scan_udf = make_arrow_udf(scanner.scan, result_type)
        scanned_df = scanned_df.withColumn(
            "finding", scan_udf(col("row")[text_column], "finding")
        )
    return scanned_df


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` to every row, replacing existing columns with those names.

    A word is a run of ASCII letters, digits and non-ASCII characters. It counts as a hit if it is part of a matched
    benchmark n-gram. `item_ids` lists the items whose n-grams matched, sorted as strings. Each span is a contiguous
    run of hits, given as both code point offsets in the original text and word offsets, zero-based and end-exclusive.

    Null and empty texts have no words, and an empty benchmark matches nothing. Texts are never truncated,
    duplicate rows are preserved, and no other column is read.
    """
    row = col("row")
    for name in _SCAN_RESULT_TYPE.names:
        row = row.withField(name, col("finding")[name])
    return (
        _scan_documents(docs, benchmark, text_column)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no hits, unchanged."""
    return (
        _scan_documents(docs, benchmark, text_column)
        .where(col("finding.n_hit") == 0)
        .select("row.*")
    )
