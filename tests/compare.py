"""Order-insensitive result comparison, with a tolerance for floating-point columns."""

import contextlib
import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left, right, rtol=1e-10, atol=1e-10, err_msg=name
            )
        elif not left.equals(right):
            mismatches = [
                (a, b) for a, b in zip(left.to_pylist(), right.to_pylist()) if a != b
            ]
            assert not mismatches, f"{name}: {mismatches[:3]}"


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> list[str]:
    """Return the physical plan as a list of lines."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().splitlines()


def _column_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sortable_cols = [
        column for column in table.columns if not pa.types.is_list(column.type)
    ]
    keys = [column for column in sortable_cols if not pa.types.is_floating(column.type)]
    keys += [
        pc.round(column, 7)
        for column in sortable_cols
        if pa.types.is_floating(column.type)
    ]
    names = [str(position) for position in range(len(keys))]
    indices = pc.sort_indices(
        pa.table(keys, names), [(name, "ascending") for name in names]
    )
    return table.take(indices)
