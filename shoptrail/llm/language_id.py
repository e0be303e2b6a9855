"""Language identification with a byte-level recurrent neural network.

The network is trained on a bounded sample of labelled texts and serialized with the tasks, so inference needs no
shuffle. Texts are split into consecutive fixed-size windows, which lets long and short texts be batched together.
The network predicts language probabilities for every byte, and these are mean-pooled over the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from shoptrail.llm.batches import (
    make_arrow_udf,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from shoptrail.llm.recurrent import PADDING, ByteNetwork, train_network

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 512
EXCERPT_CHARS = 360


def _iter_window_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of padded byte windows, one window per column, with the index of each window's source text."""
    data, offsets = flatten_bytes(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    for batch_start in range(0, len(text_indices), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        positions = starts[batch] + np.arange(WINDOW_BYTES)[:, None]
        windows = data.take(positions, mode="clip").astype(np.int16)
        windows[positions >= offsets[text_indices[batch] + 1]] = PADDING
        yield windows, text_indices[batch]


@dataclass
class LanguageModel:
    """A trained network and its languages in alphabetical order. Without training data, these are None and empty."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely `lang` of each text and its mean probability as `score`."""
        predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if self.network:
            totals = np.zeros((len(texts), len(self.languages)))
            for windows, text_indices in _iter_window_batches(texts):
                np.add.at(
                    totals,
                    text_indices,
                    self.network.probabilities(windows).sum(axis=0).T,
                )
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            totals = totals[has_letter]
            predictions[has_letter] = np.array(self.languages, object)[
                totals.argmax(axis=1)
            ]
            scores[has_letter] = totals.max(axis=1) / totals.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    def label_bytes(self, texts: pa.Array) -> pa.Array:
        """Return the index in `languages` of the most likely language for each byte of each text."""
        labels = [np.zeros(0, np.int16)]
        lengths = np.zeros(len(texts), np.int64)
        for windows, text_indices in (
            _iter_window_batches(texts) if self.network else ()
        ):
            labels.append(
                self.network.probabilities(windows)
                .argmax(axis=1)
                .T[windows.T != PADDING]
                .astype(np.int16)
            )
            np.add.at(lengths, text_indices, (windows != PADDING).sum(axis=0))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), np.concatenate(labels)
        )


def _sample_training_excerpts(
    docs: DataFrame, max_rows: int, seed: int, text_column: str, label_column: str
) -> pa.Table:
    """Sample up to `max_rows` distinct excerpts by text hash, roughly balanced across languages."""
    labelled = docs.select(
        col(text_column).alias("text"), col(label_column).alias("lang")
    )
    labelled = labelled.filter(col("lang").isNotNull())
    counts = dict(labelled.groupBy("lang").count().head(max_rows + 1))
    if len(counts) > max_rows:
        raise ValueError(
            f"{label_column} has more distinct values than the {max_rows} rows of the sample"
        )
    if not counts:
        return labelled.limit(0).toArrow()

    text = col("text")
    text_hash = pmod(xxhash64(lit(seed), "text"), lit(1 << 48))
    count_by_lang = create_map(
        *(lit(value) for pair in counts.items() for value in pair)
    )
    # Approximate the text's random rank within its language, so few rows pass the filter however large the corpus is.
    approx_rank = text_hash / float(1 << 48) * count_by_lang[col("lang")]
    start = 1 + text_hash % greatest(length(text) - EXCERPT_CHARS + 1, lit(1))
    candidates = labelled.filter(approx_rank < max_rows).filter(text.rlike(r"\p{L}"))
    excerpts = candidates.select(
        approx_rank.alias("turn"),
        "lang",
        substr(text, start, lit(EXCERPT_CHARS)).alias("text"),
    )
    return excerpts.distinct().orderBy("turn", "lang", "text").limit(max_rows).toArrow()


def train_language_model(
    docs: DataFrame,
    max_rows: int = 4000,
    units: int = 16,
    steps: int = 200,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train the network on one excerpt of up to `EXCERPT_CHARS` from each of at most `max_rows` labelled texts.

    Rows with a null label or no letters are ignored, and duplicate texts count once. The result depends only on the
    texts and labels, not on row order or partitioning. Without usable training data, the model has no languages.
    """
    sample = _sample_training_excerpts(docs, max_rows, seed, text_column, label_column)
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = zip(*_iter_window_batches(sample["text"].combine_chunks()))
    network = train_network(
        np.hstack(windows), labels[np.concatenate(text_indices)], units, steps, seed
    )
    return LanguageModel(tuple(languages), network)


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    return make_arrow_udf(model.predict, "lang string, score double")(text_column)


def predict_byte_languages(model: LanguageModel, text: Column | str) -> Column:
    """Predict an index into `model.languages` for every UTF-8 byte, to locate passages in another language."""
    return make_arrow_udf(model.label_bytes, "array<smallint>")(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite `lang_pred` and its probability `score`, predicted from the full text and no other column.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Duplicate rows are preserved.
    """
    predicted = docs.withColumn("lang_pred", _predict_language(model, text_column))
    return predicted.withColumns(
        {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose top language score exceeds `min_score`, without modifying them.

    Null texts and texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col(text_column).rlike(r"\p{L}"))
    return docs.filter(_predict_language(model, text_column)["score"] > min_score)
