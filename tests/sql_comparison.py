"""Compare a job's output with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandwork.sources.tables import SCHEMAS


def assert_matches_sql(result_df: DataFrame, query: str, tables_dir: Path) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(tables_dir / f"{name}.parquet")).create_view(name)
        expected = conn.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows > 0

    float_columns = [name for name, dtype in result_df.dtypes if "double" in dtype]
    sort_keys = [
        (name, "ascending") for name in result_df.columns if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in result_df.columns:
        if name in float_columns:
            arrays = (_to_flat_numpy(table[name]) for table in (actual, expected))
            np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert actual[name].equals(expected[name]), name


def _to_flat_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
    ).to_numpy()
