"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedlens.frames import create_small_dataframe
from feedlens.sources.tables import LINE_SCHEMA, POST_SCHEMA, SCHEMAS

START = datetime(2024, 5, 17, 22, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000


def get_sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_post(
    post_id: int,
    text: str | None,
    arrival: float = 0,
    *,
    delay: float | None = 0,
    user: int | None = 1,
    lang: str | None = "en",
    geo: tuple[float | None, float | None] | None = None,
) -> tuple:
    """Build a `posts` row received at `timestamp_at(arrival)`, `delay` seconds after event time."""
    event_time = None if delay is None else timestamp_at(arrival - delay)
    return post_id, event_time, timestamp_at(arrival), user, lang, text, geo


def make_posts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, POST_SCHEMA)


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_small_dataframe(spark, enumerate(lines, start=1), LINE_SCHEMA)


def write_tables(
    output_dir: Path,
    rows_by_table: Mapping[str, Sequence[tuple]],
    base_dir: str | None = None,
) -> str:
    """Write each table as Parquet, appending the given rows to those from `base_dir`, if set."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, ())
        ]
        base_tables = [pq.read_table(f"{base_dir}/{name}.parquet")] if base_dir else []
        table = pa.concat_tables([*base_tables, pa.Table.from_pylist(records, schema)])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_report(report_dir: Path) -> list[str]:
    """Return the lines of all part files in `report_dir`, in filename order."""
    text = b"".join(
        part.read_bytes() for part in sorted(report_dir.glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def drop_cached_blocks(spark: SparkSession) -> int:
    """Drop all cached blocks to simulate executor loss and return the number of persisted RDDs."""
    rdd_ids = list(spark.sparkContext._jsc.getPersistentRDDs())
    for rdd_id in rdd_ids:
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            rdd_id, True
        )
    return len(rdd_ids)


def invalidate_shuffle_output(spark: SparkSession) -> None:
    """Unregister all shuffle output to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    columns = [
        [
            v.replace(tzinfo=None) - v.utcoffset() if isinstance(v, datetime) else v
            for v in values
        ]
        for values in df.toArrow().to_pydict().values()
    ]
    return list(zip(*columns, strict=True))


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert the rows are equal as multisets. Float tolerance only allows for summation order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df, rows)
