"""Helpers to run DuckDB SQL over a data directory and compare results regardless of row order."""

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spotgauge.plans.catalog import QUERIES


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run `sql` with `extra_tables` and every Parquet table in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem not in extra_tables:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-7, atol: float = 1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, comparing floats within a tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_list(
            actual_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            both_null = (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
            matches = both_null | np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=rtol, atol=atol
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first: {actual_col[mismatches[0]]} instead of {expected_col[mismatches[0]]} "
            f"in {actual.slice(mismatches[0], 1).to_pylist()}"
        )


def assert_matches_on_expected_columns(actual: pa.Table, expected: pa.Table) -> None:
    assert_same_rows(actual.select(expected.column_names), expected)


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a catalog query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
