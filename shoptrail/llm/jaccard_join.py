"""Near-duplicate detection: cluster documents by the exact Jaccard similarity of their word shingles.

Candidates come from prefix filtering: under any global shingle ordering, two sets that meet the threshold share a
shingle in their short prefixes (Rong et al., 2013). Sets are bucketed by their prefixes in rarest-first order. A pair
from a bucket must also share a prefix shingle under each of several hash orderings before the full sets are compared.

Buckets are never expanded into all pairs. Each pass compares a few pivots with the other members and merges the groups
that match; later passes only compare members of different groups. Thousands of near duplicates therefore cost about one
comparison each, and the result is still exact, as passes repeat until every pair that could merge groups is resolved.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.batches import to_binary_array, make_arrow_udf
from shoptrail.llm.documents import (
    document_key,
    filter_kept_documents,
    checkpoint_stage,
)
from shoptrail.operators.components import connected_components, relabel
from shoptrail.operators.keys import join_lookup

PIVOT_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`), minimum Jaccard `threshold` and number of orderings. `orders` only affects performance."""

    words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.words < 1 or self.orders < 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, orders at least 2, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so comparisons avoid rounding errors."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. Fewer than `words` words form a single shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.shingle_set, to_binary_array(texts).to_pylist()),
            pa.list_(pa.int64()),
        )

    def outlines(self, texts: pa.Array) -> pa.Array:
        """Summarize each shingle set as its `size`, `digest` and `head` (the shingle hashes up to a fixed cutoff)."""
        head_fraction = min(1.0, 1.75 * (1 - self.threshold))
        max_head_hash = min(int(head_fraction * 2**64) - 2**63, 2**63 - 1)
        sets = [self.shingle_set(text) for text in to_binary_array(texts).to_pylist()]
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(
                [hashlib.sha256(hashes).digest()[:16] for hashes in sets], pa.binary()
            ),
            "head": pa.array(
                [hashes[hashes <= max_head_hash] for hashes in sets],
                pa.list_(pa.int64()),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _distinct_shingle_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a `node` id and its first `document`."""
    by_digest = summaries.filter(col("size") > 0).groupBy("digest", "size")
    return by_digest.agg(
        F.min("row").alias("node"), F.min("document").alias("document")
    )


def _can_reach_threshold(shared_count: Column, similarity: SimilarityConfig) -> Column:
    """Check whether a set can meet the threshold when only `shared_count` of its shingles occur in other sets."""
    numerator, denominator = similarity.ratio
    return shared_count.cast("long") * denominator >= col("size") * numerator


def _filter_candidate_sets(
    summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop sets whose `head` alone has too many shingles found in no other set. This prunes most of a corpus."""
    postings = summaries.withColumn("set", xxhash64("digest")).select(
        "row", "set", explode("head").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("row").alias("node"), (F.min("set") == F.max("set")).alias("one_set")
    )
    unique_counts = shingle_stats.filter("one_set").groupBy("node").count()
    set_stats = (
        _distinct_shingle_sets(summaries)
        .join(unique_counts, "node", "left")
        .fillna(0, ["count"])
    )
    return set_stats.filter(
        _can_reach_threshold(col("size") - col("count"), similarity)
    ).select("node", "size", "document")


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's `shingles` (rarest first), its `prefix` length and its `other_prefixes` under hash orderings.

    Shingles unique to one set sort first in every ordering. They can never match, so they are omitted.
    """
    numerator, denominator = similarity.ratio
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared_shingles = (
        join_lookup(postings, frequencies, ["shingle"])
        .groupBy("node")
        .agg(rarest_first.alias("shingles"))
    )
    min_overlap = expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")

    def build_hashed_prefix(seed: int) -> Column:
        hashes = transform("shingles", lambda shingle: xxhash64(lit(seed), shingle))
        return F.slice(sort_array(hashes), 1, "prefix")

    return (
        shared_shingles.join(sets.select("node", "size"), "node")
        .filter(_can_reach_threshold(size("shingles"), similarity))
        .withColumn("prefix", (size("shingles") - min_overlap + 1).cast("int"))
        .withColumn(
            "other_prefixes",
            array(*map(build_hashed_prefix, range(1, similarity.orders))),
        )
    )


def _explode_prefix_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode the sets into one row per prefix shingle, which is the bucket key.

    A pair belongs to the bucket of its first shared shingle, so it can be skipped where both sets have the same
    `previous` shingle. The remaining shingles bound the overlap, and therefore `reach`, the maximum size of a match.
    """
    numerator, denominator = similarity.ratio

    def build_member(shingle: Column, index: Column) -> Column:
        previous = coalesce(get("shingles", index - 1), xxhash64("node"))
        remaining = size("shingles") - index
        return struct(
            shingle.alias("shingle"),
            previous.alias("previous"),
            remaining.alias("rest"),
        )

    members = sets.select(
        "node",
        "size",
        inline(transform(F.slice("shingles", 1, "prefix"), build_member)),
    )
    max_match_size = expr(
        f"CAST(rest AS BIGINT) * {numerator + denominator} DIV {numerator} - size"
    )
    return members.select(
        "shingle",
        "previous",
        "node",
        "size",
        max_match_size.alias("reach"),
        col("node").alias("group"),
    )


def _filter_active_buckets(members: DataFrame, num_pivots: int) -> DataFrame:
    """Keep the members that could still merge two groups in their bucket, and flag the next pivots with `is_pivot`.

    The pivots are the member with the largest `reach - size`, plus a random sample that includes about `num_pivots`
    members from outside the bucket's largest group. A bucket's pair count thus scales with its size times `num_pivots`.
    """
    group_stats = members.groupBy("shingle", "group").agg(
        count("*").alias("count"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        F.min("previous").alias("min_previous"),
        F.max("previous").alias("max_previous"),
        F.max(struct((col("reach") - col("size")).alias("room"), "node")).alias("best"),
    )
    bucket_stats = group_stats.groupBy("shingle").agg(
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.min("min_size").alias("min_size"),
        F.max("max_reach").alias("max_reach"),
        (F.min("min_previous") != F.max("max_previous")).alias("has_own_pairs"),
        F.max("best")["node"].alias("best"),
    )
    joined = join_lookup(
        members,
        bucket_stats.filter(col("has_own_pairs") & (col("outsiders") > 0)),
        ["shingle"],
    )
    size_filtered = joined.filter(
        (col("reach") >= col("min_size")) & (col("size") <= col("max_reach"))
    )
    uniform_hash = pmod(xxhash64("node"), lit(1 << 48)) / float(1 << 48)
    is_pivot = (col("node") == col("best")) | (
        uniform_hash * col("outsiders") < num_pivots
    )
    return size_filtered.select(*members.columns, is_pivot.alias("is_pivot"))


def _candidates(members: DataFrame) -> DataFrame:
    """Return the (`pivot`, `node`) pairs that pass their bucket's filters, with their groups as `a` and `b`."""
    left, right = col("one"), col("other")
    packed = members.select(
        "shingle", struct(*members.drop("shingle").columns).alias("other")
    )
    pairs = (
        packed.filter(right["is_pivot"])
        .withColumnRenamed("other", "one")
        .join(packed, "shingle")
    )
    pairs = pairs.filter(
        (left["group"] != right["group"])
        & (left["previous"] != right["previous"])
        & (left["size"] <= right["reach"])
        & (right["size"] <= left["reach"])
        & (~right["is_pivot"] | (left["node"] < right["node"]))
    )
    return (
        pairs.select("one.node", "other.node", "one.group", "other.group")
        .toDF("pivot", "node", "a", "b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the candidates whose prefixes overlap under every hash ordering and whose similarity meets the threshold."""
    numerator, denominator = similarity.ratio
    left, right = col("one"), col("other")
    packed = sets.select(
        "node", struct("size", "shingles", "other_prefixes").alias("other")
    )
    # Join on the pivot last, so a skewed pivot is split across tasks by the actual data size of its candidates.
    pairs = candidates.join(packed, "node").join(packed.toDF("pivot", "one"), "pivot")
    prefixes_overlap = zip_with(
        left["other_prefixes"], right["other_prefixes"], arrays_overlap
    )
    overlap = size(array_intersect(left["shingles"], right["shingles"])).cast("long")
    is_similar = (
        overlap * (numerator + denominator)
        >= (left["size"] + right["size"]) * numerator
    )
    return pairs.filter(when(array_min(prefixes_overlap), is_similar)).select("a", "b")


def _build_component_mappings(
    sets: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return the mapping tables that, applied in order, map every matched node to its connected component."""
    members = _explode_prefix_buckets(sets, similarity)
    mappings = []
    num_pivots = 0
    while not (
        members := checkpoint_stage(
            _filter_active_buckets(members, num_pivots), "open-buckets"
        )
    ).isEmpty():
        mappings.append(
            connected_components(
                checkpoint_stage(
                    _verify_candidate_pairs(_candidates(members), sets, similarity),
                    "similar-pairs",
                )
            )
        )
        members = relabel(
            members.filter("NOT is_pivot").drop("is_pivot"), "group", mappings[-1:]
        )
        num_pivots = PIVOT_GROWTH_FACTOR * max(num_pivots, 1)
    return mappings


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning each row's id, `n_shingles`, `component_id`, `is_first` and `document` key.

    Text is split on ASCII whitespace and only A-Z are lowercased. `component_id` is the smallest id in the row's
    connected component, and is null only if all its ids are; `is_first` marks the component's first document. The
    threshold is inclusive. Null and blank texts have no shingles and never match. Rows with the same id and text
    get the same result. No other columns are read, and empty input gives empty output.
    """
    texts = docs.select(
        document_key(id_column, text_column), col(text_column).alias("text")
    )
    summary = make_arrow_udf(
        similarity.outlines, "size long, digest binary, head array<long>"
    )("text")
    summaries = texts.select("document", summary.alias("outline")).select(
        "document", "outline.*"
    )
    summaries = checkpoint_stage(
        summaries.withColumn("row", monotonically_increasing_id()), "outlines"
    )

    # The candidates grow with the corpus, so don't broadcast them; a shuffle hash join also avoids sorting the texts.
    candidate_docs = texts.join(
        checkpoint_stage(
            _filter_candidate_sets(summaries, similarity), "linkable"
        ).hint("shuffle_hash"),
        "document",
    )
    shingles = make_arrow_udf(similarity.shingle_sets, "array<long>")("text").alias(
        "shingles"
    )
    sets = checkpoint_stage(
        candidate_docs.dropDuplicates(["document"]).select("node", "size", shingles),
        "shingle-sets",
    )
    mappings = _build_component_mappings(
        checkpoint_stage(_build_prefixes(sets, similarity), "ordered-sets"), similarity
    )

    nodes = _distinct_shingle_sets(summaries).select(
        "digest", "document", col("node").alias("group")
    )
    grouped = checkpoint_stage(relabel(nodes, "group", mappings), "set-groups")
    first_by_group = grouped.groupBy("group").agg(F.min("document").alias("first"))
    first_by_digest = join_lookup(grouped, first_by_group, ["group"]).select(
        "digest", "first"
    )
    first_document = coalesce("first", "document")
    return join_lookup(summaries, first_by_digest, ["digest"], "left").select(
        col("document.id").alias(id_column),
        col("size").alias("n_shingles"),
        first_document["id"].alias("component_id"),
        (first_document == col("document")).alias("is_first"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per near-duplicate group, its first document, preserving all columns regardless of their names."""
    groups = near_duplicate_groups(docs, similarity, id_column, text_column)
    return filter_kept_documents(
        docs, groups.withColumnRenamed("is_first", "kept"), id_column, text_column
    )
