"""Tests for Spark session tuning."""

from __future__ import annotations

import os

import pyarrow as pa

from linehouse.session import tune_session


def test_tune_session_preserves_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.artifact.isolation.enabled", "true")
    assert (
        tune_session(session).conf.get("spark.sql.artifact.isolation.enabled") == "true"
    )
