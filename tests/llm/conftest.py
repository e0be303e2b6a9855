import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken

from shoptrail.llm import queries
from shoptrail.llm.pre_tokens import SPLIT_PATTERN


@pytest.fixture(scope="session")
def tokenizer():
    return queries.load_bpe_tokenizer()


@pytest.fixture(scope="session")
def expected_ids(tokenizer):
    """Return a reference encoder that maps text to token ids using tiktoken."""
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def sample_rows(medium_data):
    table = pq.read_table(f"{medium_data}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def by_definition(medium_data):
    def run_reference_query(name):
        with duckdb.connect() as conn:
            for table in ("documents", "benchmark"):
                conn.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{medium_data}/{table}.parquet'"
                )
            return conn.sql(queries.get_reference_sql(name)).fetchall()

    return run_reference_query
