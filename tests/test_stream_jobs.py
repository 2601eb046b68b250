"""The stream jobs over several micro-batches, with a stop and a restart, give what one
batch gives; a batch done again changes nothing. The log lines are made up for the tests."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from cinerank.operators import realtime
from cinerank.operators.maintenance import web_rating_changes
from cinerank.plans.maintenance import rating_upsert
from cinerank.schemas import APP_LOG


def _log(spark, folder: str, first: int, count: int) -> None:
    """One file with ``count`` ratings by four users; every seventh line is no rating."""
    when = datetime.datetime(2024, 5, 1)
    lines = [(i, when, f"INFO MOVIE_RATING_PREFIX:{i % 4}|{i * 5 % 9}|{i % 5 + 0.5}|{1000 + i}" if i % 7 else "INFO idle")
             for i in range(first, first + count)]
    spark.createDataFrame(lines, APP_LOG).coalesce(1).write.mode("append").parquet(folder)


def _rows(df) -> list:
    return sorted(map(repr, df.collect()))


def test_a_payload_is_cut_into_fields_once(spark):
    log = spark.range(1).selectExpr("id AS log_offset", "string(id) AS value")
    events = realtime.good_events(realtime.judge_events(realtime.log_payloads(log)))
    assert events._jdf.queryExecution().optimizedPlan().toString().count("transform(split(") == 1
