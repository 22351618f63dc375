"""Read the input tables from a data directory, where each is stored as ``NAME.parquet``."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from linehouse.functions.times import utc_month
from linehouse.schemas import INPUT_SCHEMAS, to_ddl
from linehouse.session import tune_task_sizes


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the schema of input table ``name``. Raise on missing columns instead of reading nulls."""
    actual_columns = spark.read.parquet(path).columns
    missing = [column for column in INPUT_SCHEMAS[name] if column not in actual_columns]
    if missing:
        raise ValueError(
            f"{path} is not a table of {name}: it lacks the columns {', '.join(missing)}"
        )
    df = spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path)
    return tune_task_sizes(df) if name == "odds_snapshots" else df


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory using its declared schema."""
    return read_with_schema(spark, f"{data_dir}/{name}.parquet", name)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``odds_snapshots``, the source table of quotes."""
    return read_input(spark, data_dir, "odds_snapshots")


def list_arrival_months(df: DataFrame, arrival_col: str) -> list[date]:
    """Return the first day of each UTC month in which rows arrived, sorted for a monthly backfill."""
    return sorted(
        month for (month,) in df.select(utc_month(arrival_col)).distinct().collect()
    )


def arrived_by_month_end(arrival_col: str, month: date) -> Column:
    """Return a predicate for rows that arrived by the end of the month. It is pushed down to the Parquet scan."""
    return col(arrival_col) < _month_start(month + timedelta(days=31))


def arrived_in_month(arrival_col: str, month: date) -> Column:
    """Return a predicate for rows that arrived during the month."""
    return (col(arrival_col) >= _month_start(month)) & arrived_by_month_end(
        arrival_col, month
    )


def _month_start(day: date) -> datetime:
    return datetime(day.year, day.month, 1, tzinfo=timezone.utc)
