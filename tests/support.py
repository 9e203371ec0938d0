"""Shared test helpers."""

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event

import duckdb
from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from roomtally.definitions import expand_definitions
from roomtally.sources.scratch import SHARED_FOLDER_SETTING

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def start_spark(shared_folder: Path) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        SHARED_FOLDER_SETTING: str(shared_folder),
    }
    conf = SparkConf().setAll(list(settings.items()))
    spark = SparkSession.builder.master("local[*]").config(conf=conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def disable_partition_coalescing(spark: SparkSession):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    return configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@contextmanager
def losing_shuffles(spark: SparkSession, every: int = 3) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once per ``every`` shuffles."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = Event()
    statuses = tracker.shuffleStatuses()

    def get_latest_shuffle_id() -> int:
        return max(map(int, statuses.keys().mkString(" ").split()), default=-1)

    def drop_shuffle_outputs(next_loss_id: int) -> int:
        loss_count = 0
        while not stop_event.wait(0.002):
            status = statuses.get(shuffle_id := get_latest_shuffle_id())
            if (
                shuffle_id >= next_loss_id
                and status.isDefined()
                and status.get().numAvailableMapOutputs()
            ):
                tracker.removeOutputsOnExecutor("driver")
                next_loss_id = shuffle_id + every
                loss_count = loss_count + 1
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(
            drop_shuffle_outputs, get_latest_shuffle_id() + 1
        )
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count_future.result(), "no shuffle output was lost"


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection.sql(sql)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Expand ``{{name}}`` definition placeholders in a DuckDB query and fetch its rows."""
    return run_sql(expand_definitions(sql), data_dir).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sort_rows(
        zip(
            *(
                column.to_pylist()
                for column in _cast_to_timestamp_ntz(df).toArrow().columns
            )
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [repr(non_floats), [value for value in row if isinstance(value, float)]]

    return sorted((tuple(row) for row in rows), key=sort_key)


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring order and comparing doubles with a relative tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns, types and rows match a DuckDB query result."""
    expected = run_sql(sql, data_dir)
    expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(df, expected.fetchall())


def get_parquet_mtimes(folder: Path) -> dict[str, int]:
    """Map each Parquet path under ``folder`` to its modification time in nanoseconds."""
    return {str(file): file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected


def _cast_to_timestamp_ntz(df: DataFrame) -> DataFrame:
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {name: df[name].cast("timestamp_ntz") for name in timestamp_columns}
    )
