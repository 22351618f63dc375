"""Tests for table storage, raw files, the catalog and compaction."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from linehouse.operators.joins import upsert_rows
from linehouse.session import get_shared_dir
from linehouse.sources.catalog import SourceTableError, publish_table, read_source
from linehouse.sources.objects import RawStore
from linehouse.sources.tables import Store, Table
from tests.awkward import EDGE_CASE_KEYS
from tests.building import collect_multiset, quotes, table

PRICES = Table("prices", {"name": "string", "price": "int", "day": "date"}, ("day",))
FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)


def make_prices_df(spark, *rows):
    return spark.createDataFrame(rows, "name string, price int, day date")


@pytest.fixture
def filled(spark, store) -> Store:
    store.replace(
        PRICES,
        make_prices_df(
            spark, ("a", 1, FIRST), (None, 2, FIRST), ("b", 3, SECOND), ("c", 4, None)
        ),
    )
    return store


def test_failed_load_commits_nothing(spark, filled):
    with pytest.raises(Exception, match="disk full"), filled.load() as load:
        load.replace(PRICES, make_prices_df(spark, ("x", 9, FIRST)))
        load.append(
            PRICES,
            make_prices_df(spark, ("y", 9, FIRST)).withColumn(
                "price", raise_error("disk full")
            ),
        )
    assert sorted(collect_multiset(filled.read(PRICES), "price")) == [1, 2, 3, 4]
    assert len(filled.unused_folders(PRICES)) == 1


def test_load_fails_after_concurrent_commit(spark, filled):
    with pytest.raises(FileExistsError), filled.load() as load:
        load.append(PRICES, make_prices_df(spark, ("y", 8, FIRST)))
        filled.replace(PRICES, make_prices_df(spark, ("x", 9, FIRST)))
    assert collect_multiset(filled.read(PRICES), "price") == {9: 1}


def test_exactly_one_concurrent_writer_creates_file(store):
    with ThreadPoolExecutor(8) as pool:
        for name in map(str, range(30)):
            futures = [
                pool.submit(store.folder.create_text, name, str(writer))
                for writer in range(8)
            ]
            successful_writers = [
                str(n)
                for n, future in enumerate(futures)
                if not isinstance(future.exception(), FileExistsError)
            ]
            assert successful_writers == [store.folder.read_text(name)]
    assert len(store.folder.matching("*")) == 30


def test_replace_clears_target_partitions_without_new_rows(spark, filled):
    with filled.load() as load:
        load.replace(PRICES, make_prices_df(spark, ("x", 9, FIRST)), {FIRST, SECOND})
    assert collect_multiset(filled.read(PRICES)) == {
        ("x", 9, FIRST): 1,
        ("c", 4, None): 1,
    }


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, filled):
    original_folders = set(filled.folders(PRICES))
    updates_df = make_prices_df(spark, (None, 20, FIRST), ("d", 5, FIRST))
    filled.replace(
        PRICES, upsert_rows(filled.read(PRICES, {FIRST}), updates_df, ["name"]), {FIRST}
    )
    assert collect_multiset(filled.read(PRICES), "price") == dict.fromkeys(
        [1, 20, 3, 4, 5], 1
    )
    assert [
        folder[-10:] for folder in original_folders - set(filled.folders(PRICES))
    ] == ["2026-01-01"]


def test_publish_syncs_catalog_with_added_and_replaced_partitions(spark, filled):
    publish_table(filled, PRICES, "followed_prices")
    with filled.load() as load:
        load.replace(PRICES, make_prices_df(spark, ("x", 9, None)), {None, FIRST})
    publish_table(filled, PRICES, "followed_prices")
    assert collect_multiset(spark.table("followed_prices")) == {
        ("x", 9, None): 1,
        ("b", 3, SECOND): 1,
    }
    assert len(filled.unused_folders(PRICES)) == 2


def test_publish_rejects_conflicting_catalog_name(spark, filled, tmp_path):
    publish_table(filled, PRICES, "taken_prices")
    with pytest.raises(ValueError, match="already stands for"):
        publish_table(Store(spark, str(tmp_path / "other")), PRICES, "taken_prices")
    assert spark.table("taken_prices").count() == 4


def test_read_source_reports_missing_table_or_column(spark):
    with pytest.raises(SourceTableError, match="nowhere does not exist"):
        read_source(spark, "nowhere")
    quotes(spark, {}).drop("odds").createOrReplaceTempView("narrow_source")
    with pytest.raises(SourceTableError, match="lacks the columns odds"):
        read_source(spark, "narrow_source")


def test_raw_store_round_trips_any_key_without_path_traversal(spark, raw, tmp_path):
    keys = [
        *EDGE_CASE_KEYS,
        "bronze/odds/x/../../../../out.json",
        "bronze/odds/x/%2E%25/",
        "bronze/odds/x/%~/a%-",
    ]
    bodies = {key: "é" * index for index, key in enumerate(keys)}
    raw.put(
        table(
            spark,
            "bronze_objects",
            ({"object_key": key, "body": body} for key, body in bodies.items()),
        )
    )
    assert collect_multiset(
        raw.read(raw.list()), "object_key", "size_bytes", "body"
    ) == {
        (key, 2 * len(body), body): 1
        for key, body in bodies.items()
        if key.startswith("bronze/odds/")
    }
    assert [path.name for path in Path(tmp_path).iterdir()] == ["lake"]
    assert raw.list("no_such_sport").isEmpty()


def test_raw_store_rejects_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RawStore(spark, str(tmp_path / "missing"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
