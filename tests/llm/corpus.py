"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Same old text, twice over."),
    (4, "Same old text, twice over."),
    (4, "Another text under a reused id."),
    (None, "A text without an id."),
    (None, None),
    (5, " ".join(f"wörd{i}" for i in range(60_000))),
    (6, "😀 \x00 é 　 中文"),
]

# Names that could collide with the operators' intermediate columns.
CLASHING_NAMES = "document row digest size count line numbers place finding outline id content node a.b".split()


def make_documents(spark, rows, partitions=3, **columns):
    """Build a DataFrame from (doc_id, text) rows, with extra columns given as lists."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_documents_with_clashing_columns(spark, rows, *extra_names):
    """Build documents with a column per clashing name, filled with that name, plus an unsortable map column."""
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in (*CLASHING_NAMES, *extra_names)
    }
    return make_documents(
        spark,
        rows,
        tags=pa.nulls(len(rows), pa.map_(pa.string(), pa.string())),
        **extra_columns,
    )


def assert_clashing_columns_unchanged(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def make_random_texts(fragments, count, max_fragments, seed=0):
    """Generate `count` texts, each concatenating fewer than `max_fragments` random fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def get_query_plan(rows, capsys):
    rows.explain()
    return capsys.readouterr().out
