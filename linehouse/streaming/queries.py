"""Run each streaming job over a replay of the input tables in a data directory.

Rows are delivered to an input directory in arrival order. The job stops after each delivery
and resumes from its checkpoint for the next. The result is the job's output table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_micros, zeroifnull

from linehouse.functions.keys import is_bronze_key
from linehouse.functions.times import utc_month
from linehouse.plans.fact import FACT, FactTable
from linehouse.plans.lakehouse import Lakehouse
from linehouse.plans.silver import SilverTable
from linehouse.schemas import INPUT_SCHEMAS, QUOTE_SCHEMA
from linehouse.session import new_scratch_path, setting
from linehouse.sources.catalog import new_scratch_prefix
from linehouse.sources.folders import Folder
from linehouse.sources.inputs import list_arrival_months, arrived_in_month, read_input
from linehouse.sources.objects import create_scratch_raw_store
from linehouse.sources.tables import PARQUET_OPTIONS, Store, create_scratch_store

logger = logging.getLogger(__name__)

_ARRIVAL_COLUMNS = {
    "odds_snapshots": "loaded_at",
    "bronze_objects": "last_modified",
    "game_results": "reported_at",
}
_NUM_DELIVERIES = 3

# Keeping one file open per delivery lets a task skip sorting by delivery. Covers over ten years of monthly deliveries.
_MAX_OPEN_DELIVERIES = 128


def _arrival_bucket(dfs: Iterable[DataFrame]) -> Column:
    """Assign each row to one of ``_NUM_DELIVERIES`` equal-width buckets between the earliest and latest arrival."""
    arrivals = reduce(
        DataFrame.union,
        (df.select(unix_micros("arrival").alias("micros")) for df in dfs),
    )
    min_micros, max_micros = arrivals.agg(
        zeroifnull(F.min("micros")), zeroifnull(F.max("micros"))
    ).first()
    return floor(
        (unix_micros("arrival") - min_micros)
        / ((max_micros - min_micros) // _NUM_DELIVERIES + 1)
    )
