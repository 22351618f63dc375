"""Data quality gate for the fact table: a delivery that fails the user-defined checks is quarantined in full.

A delivery is all source rows loaded on one UTC day. Each is validated independently, so submit only complete days.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from linehouse.functions.keys import QUOTE_GRAIN
from linehouse.functions.times import snapshot_instant, utc_date
from linehouse.plans.dimensions import CALENDAR_END, CALENDAR_START
from linehouse.plans.fact import MERGED_FACT, build_fact_rows
from linehouse.schemas import INPUT_SCHEMAS
from linehouse.session import checkpoint_with_metrics, run_concurrently
from linehouse.sources.tables import Store, Table, collect_partition_values

ERROR, WARN = "error", "warn"

GATE_REPORT = Table(
    "gate_report",
    {
        "load_date": "date",
        "check_name": "string",
        "severity": "string",
        "n_rows": "bigint",
        "failures": "bigint",
        "passed": "boolean",
    },
)
QUARANTINED_DELIVERIES = Table(
    "held_back",
    {**INPUT_SCHEMAS["odds_snapshots"], "load_date": "date"},
    ("load_date",),
)


@dataclass(frozen=True)
class Rule:
    """A data quality check that passes if at most ``tolerated_percent`` of a delivery's rows fail it.

    A row fails if the SQL condition ``fails_when`` is true, or if another row in the delivery has the same values
    in the ``unique`` columns (nulls compare equal). Conditions can also reference ``snapshot_day``, the date of
    a valid snapshot time. A failed ``warn`` check is reported but does not quarantine the delivery.
    """

    name: str
    fails_when: str | None = None
    unique: Sequence[str] = ()
    tolerated_percent: float = 0
    severity: str = ERROR

    def __post_init__(self) -> None:
        if bool(self.fails_when) == bool(self.unique):
            raise ValueError(f"The check {self.name} needs either fails_when or unique")
        if self.severity not in (ERROR, WARN) or not 0 <= self.tolerated_percent <= 100:
            raise ValueError(
                f"The check {self.name} needs a severity of error or warn, and a percent from 0 to 100"
            )


STANDARD_RULES = (
    Rule("game_present", "game_id IS NULL", tolerated_percent=5),
    Rule("time_readable", "snapshot_day IS NULL", tolerated_percent=5),
    Rule(
        "day_in_calendar",
        f"snapshot_day NOT BETWEEN '{CALENDAR_START}' AND '{CALENDAR_END}'",
        tolerated_percent=1,
    ),
    Rule(
        "market_accepted",
        "market_key NOT IN ('h2h', 'spreads', 'totals', 'outrights')",
        tolerated_percent=1,
    ),
    Rule("quote_unique", unique=QUOTE_GRAIN, tolerated_percent=1, severity=WARN),
)


def parse_rules(rules_json: str) -> list[Rule]:
    """Parse rules from a JSON array of objects with the fields of ``Rule``."""
    return [Rule(**fields) for fields in json.loads(rules_json)]


def evaluate_rules(source: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule per delivery. Condition checks share one scan; each uniqueness check needs its own."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "A gate needs at least one check, and a name of its own for each"
        )
    df = source.withColumns(
        {
            "load_date": utc_date("loaded_at"),
            "snapshot_day": utc_date(snapshot_instant()),
        }
    )
    condition_checks = [
        _build_check_result(rule, count("*"), count_if(expr(rule.fails_when)))
        for rule in rules
        if rule.fails_when
    ]
    results = (
        [df.groupBy("load_date").agg(array(*condition_checks).alias("results"))]
        if condition_checks
        else []
    )
    for rule in (rule for rule in rules if rule.unique):
        n_duplicates = F.sum(when(col("count") > 1, col("count")).otherwise(0))
        key_counts = df.groupBy("load_date", *rule.unique).count().groupBy("load_date")
        results.append(
            key_counts.agg(
                array(_build_check_result(rule, F.sum("count"), n_duplicates)).alias(
                    "results"
                )
            )
        )
    return reduce(DataFrame.union, results).select("load_date", inline("results"))


def load_passing_deliveries(
    source: DataFrame, store: Store, rules: Sequence[Rule] = STANDARD_RULES
) -> None:
    """Append passing deliveries to the fact table in ``store`` and write the rest to ``QUARANTINED_DELIVERIES``.

    Previously accepted deliveries are skipped. Previously quarantined deliveries are revalidated.
    """
    load_date = utc_date("loaded_at")
    with store.load() as load:
        previous_report = store.read(GATE_REPORT)
        pending = source.filter(
            ~load_date.isin(
                sorted(
                    collect_partition_values(previous_report, "load_date")
                    - set(store.parts(QUARANTINED_DELIVERIES))
                )
            )
        )
        is_fatal = (col("severity") == ERROR) & ~col("passed")
        report, (checked_dates, failed_dates) = checkpoint_with_metrics(
            evaluate_rules(pending, rules),
            collect_set("load_date"),
            collect_set(when(is_fatal, col("load_date"))),
        )
        accepted = build_fact_rows(
            pending.filter(~load_date.isin(failed_dates)),
            "loaded_at",
            lit(None).alias("correction_id"),
        )
        quarantined = pending.filter(load_date.isin(failed_dates)).withColumn(
            "load_date", load_date
        )
        if checked_dates:
            run_concurrently(
                store.spark,
                lambda: load.append(MERGED_FACT, accepted),
                lambda: load.replace(
                    QUARANTINED_DELIVERIES, quarantined, checked_dates
                ),
                lambda: load.replace(
                    GATE_REPORT,
                    previous_report.filter(
                        ~col("load_date").isin(checked_dates)
                    ).unionByName(report),
                ),
            )


def read_gate_report(store: Store) -> DataFrame:
    """Return the stored check results with ``n_published``, each delivery's row count in the fact table."""
    published_counts = (
        store.read(MERGED_FACT)
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .count()
    )
    results = store.read(GATE_REPORT).join(published_counts, "load_date", "left")
    return results.select(
        *GATE_REPORT.columns, zeroifnull("count").alias("n_published")
    )


def _build_check_result(rule: Rule, n_rows: Column, n_failures: Column) -> Column:
    passed = n_failures * 100 <= n_rows * lit(Decimal(str(rule.tolerated_percent)))
    values = (lit(rule.name), lit(rule.severity), n_rows, n_failures, passed)
    return struct(
        *(
            value.alias(name)
            for value, name in zip(values, list(GATE_REPORT.columns)[1:])
        )
    )
