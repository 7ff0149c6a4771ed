"""Helpers to build tables and compare results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.sources.tables import TABLES, Table


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: Table | str, rows) -> DataFrame:
    schema = schema.schema if isinstance(schema, Table) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    for table in TABLES:
        pq.write_table(
            arrow_table(table.schema, rows_by_table.get(table.name, [])),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table.name, pq.read_table(table.path(data_dir)))
        return connection.sql(query).to_arrow_table()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(_normalize_value, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} lacking: {missing[:3]}"


def evaluate_column_function(
    spark: SparkSession, function, values, data_type: str = "string"
) -> list:
    """Apply a column function to the values and return the results in input order."""
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return (
        input_df.select(function(input_df["value"]).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def scanned(df: DataFrame, column: str) -> tuple[list, int]:
    """Return the collected rows and the number of rows read by scans of `column`. Requires a non-adaptive plan."""
    result = df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if column in scan.schema().fieldNames()
    )
    return result, sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def pieces(output_dir) -> list[str]:
    """Return the text of each part file in an output directory, ordered by file name."""
    return [
        path.read_bytes().decode() for path in sorted(Path(output_dir).glob("part-*"))
    ]


def read_output_lines(output_dir) -> list[str]:
    return "".join(pieces(output_dir)).split("\n")[:-1]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value
