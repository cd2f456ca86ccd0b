"""Helpers for building test tables, collecting Spark metrics and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.sources.tables import SCHEMAS

NAN = float("nan")
TABLES = tuple(SCHEMAS)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). `schema` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts them as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect metrics for the block's jobs, populated on exit: input rows `read`, rows `shuffled`, `shuffled_bytes`."""
    sc = spark.sparkContext
    totals = Counter()
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Skipped stages may be evicted from the status store immediately.
        if tracker.getStageInfo(stage):
            metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
            totals.update(
                read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
            )
            totals.update(shuffled_bytes=metrics.shuffleWriteBytes())


@contextmanager
def largest_task(spark: SparkSession) -> Iterator[Counter]:
    """Collect the maximum shuffle rows written (`sent`) and read (`received`) by any one task, populated on exit."""
    sc = spark.sparkContext
    max_rows = Counter()
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "largest task")
    try:
        yield max_rows
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if info := tracker.getStageInfo(stage):
            tasks = (
                sc._jsc.sc()
                .statusStore()
                .taskList(stage, info.currentAttemptId, info.numTasks)
            )
            for task in (
                tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
            ):
                sent = task.shuffleWriteMetrics().recordsWritten()
                received = task.shuffleReadMetrics().recordsRead()
                max_rows |= Counter(sent=sent, received=received)


def append_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet file to a table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores file names starting with an underscore, so a running stream never reads a partially written file.
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_glob = str(path / "*.parquet" if path.is_dir() else path)
                conn.from_parquet(file_glob, union_by_name=True).create(path.stem)
        return conn.sql(sql).to_arrow_table()


def read_csv_folder(folder: Path | str) -> pd.DataFrame:
    """Read and concatenate a folder's CSV files in file name order."""
    return pd.concat(
        map(pd.read_csv, sorted(Path(folder).glob("*.csv"))), ignore_index=True
    )


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with relative `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null() == expected[name].is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance * 1e-4, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][
                :10
            ] == [], f"values differ in {name}"
