"""Run DuckDB queries against the corpus tables."""

import duckdb
import pyarrow as pa


def query_corpus(sql: str, sf_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sf_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))
