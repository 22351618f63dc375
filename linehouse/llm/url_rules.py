"""Allow or block URLs by rules on hosts and paths, with a sort-merge range join of built-in functions.

With its labels reversed, a host starts with each of its parent domains, and all keys with a given start are one
interval of the sort order. Two such intervals are nested or apart. URLs and the intervals' ends are sorted
together, and a sweep keeps the stack of the intervals that are open. One sweep finds the rule hosts around each
URL, and a second one the longest rule path under each of those. Neither side is broadcast, so a block list may be
as large as the crawl.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    ifnull,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from linehouse.llm.frames import join_results
from linehouse.operators.joins import splittable
from linehouse.operators.ranking import with_range_partition_id
from linehouse.operators.sequences import with_preceding_aggregates
from linehouse.session import checkpoint

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Sorts after every byte of UTF-8, and so ends the interval of the keys with a given start.
_MAX_BYTE = b"\xff"
_OPENS, _ASKS, _CLOSES = -1, 0, 1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the ``rule`` that decides it, and its ``verdict``.

    The host follows the first ``://`` and has A to Z in lower case, and the path follows it up to a query or
    fragment. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, where the URL's path
    starts with its own. The rule whose host and path together are longest wins, then that with the longer host,
    then ``block``. If none fits, ``rule`` is null and the verdict is ``default``. A rule's null path is empty, a
    rule with a null host or verdict is ignored, and any other verdict than allow or block is an error.
    """
    url = ifnull(col("url"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    located = pages.withColumns({"host": _ascii_lower(host), "path": path})
    place = struct("host", "path")
    places = located.select(place.alias("place")).distinct()
    rules = checkpoint(_canonicalise_rules(rules))

    under_hosts = _match_prefixes(
        places.withColumn("key", _reversed_host_key(col("place.host"))),
        rules.select(
            col("host_key").alias("key"), col("host_key").alias("value")
        ).distinct(),
    )
    asked = under_hosts.select(
        "place", col("place.path"), explode("stack").alias("host_key")
    )
    path_key = concat_ws("/", "host_key", "path").alias("key")
    under_paths = _match_prefixes(
        asked.select("place", path_key), rules.select(path_key, "value")
    )

    innermost = under_paths.select(
        "place", try_element_at("stack", lit(-1)).alias("value")
    )
    winners = innermost.unionByName(places, allowMissingColumns=True).groupBy(
        col("place").alias("key")
    )
    best = F.max("value")
    decided = winners.agg(
        best["rule"].alias("rule"),
        ifnull(best["verdict"], lit(default)).alias("verdict"),
    )
    return join_results(located, place, decided, splittable)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    """``org.example.www.`` for ``www.example.org``. The last dot keeps ``examples.org`` out of the interval."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _canonicalise_rules(rules: DataFrame) -> DataFrame:
    """One row per host and path, with a ``value`` that is the greater, the higher the rule's precedence."""
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(
            concat(lit("A rule's verdict must be allow or block, not "), "verdict")
        )
    )
    distinct = (
        rules.dropna(subset=["host", "verdict"])
        .groupBy(
            _ascii_lower(col("host")).alias("host"),
            ifnull("path", lit("")).alias("path"),
        )
        .agg(F.max(verdict).alias("verdict"))
    )
    rule = concat("host", "path")
    value = struct(
        length(rule).alias("length"),
        length("host").alias("reach"),
        rule.alias("rule"),
        "verdict",
    )
    return distinct.select(
        _reversed_host_key(col("host")).alias("host_key"), "path", value.alias("value")
    )


def _match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Give each point's ``place`` a ``stack``: the ``value`` of each prefix of its ``key``, the shortest first.

    The stack has a register per level of nesting, which holds the interval last opened at that level, and its
    height is the number of intervals opened less those closed. The sorted events are cut into even ranges that
    hand their registers on, so the URLs of one host may fill any number of tasks.
    """
    start = col("key").cast("binary")
    ends = [(start, _OPENS), (concat(start, lit(_MAX_BYTE)), _CLOSES)]
    edges = prefixes.select(
        "value",
        inline(
            array(
                *(struct(at.alias("at"), lit(kind).alias("kind")) for at, kind in ends)
            )
        ),
    )
    edges = checkpoint(
        _with_running_aggregates(edges, ["at"], sums={"level": -col("kind")})
    )
    (n_levels,) = edges.agg(ifnull(F.max("level"), lit(1))).first()

    questions = points.select("place", start.alias("at"), lit(_ASKS).alias("kind"))
    registers = {
        f"level_{level}": when(
            (col("kind") == _OPENS) & (col("level") == level), struct("at", "value")
        )
        for level in range(n_levels)
    }
    events = edges.unionByName(questions, allowMissingColumns=True)
    swept = _with_running_aggregates(
        events, ["at", "kind", "place"], sums={"height": -col("kind")}, maxima=registers
    )
    stack = F.slice(
        array(*(col(name)["value"] for name in registers)), 1, col("height").cast("int")
    )
    return swept.filter(col("kind") == _ASKS).select("place", stack.alias("stack"))


def _with_running_aggregates(
    events: DataFrame, order: list[str], **measures: dict[str, Column]
) -> DataFrame:
    return with_preceding_aggregates(
        with_range_partition_id(events, order, "range"),
        [],
        order,
        col("range"),
        **measures,
    ).drop("range")
