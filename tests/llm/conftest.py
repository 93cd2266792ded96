import duckdb
import pytest

CORPUS_TABLES = ("documents", "labels", "pages", "conversations", "embeddings")


@pytest.fixture
def corpus(tables):
    """Provide a DuckDB connection with a view for each corpus table."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'"
            )
        yield connection
