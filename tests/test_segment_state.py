"""Segments kept from changes against a full run, on made-up sales."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrame

from shopfloor.operators.rfm import buyer_state, rfm_metrics, segment_buyers
from shopfloor.operators.segment_state import SegmentState, sale_changes

KIND = "sale_id bigint, customer_id bigint, total_amount decimal(18,2), sale_date date"


def _sales(n: int):
    rng = random.Random(5)
    return [(i, rng.randrange(12), rng.randrange(100, 9000) / 100, dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(90))) for i in range(n)]


def _frame(spark, rows) -> DataFrame:
    from decimal import Decimal
    return spark.createDataFrame([(i, c, Decimal(str(a)), d) for i, c, a, d in rows], KIND)


def _full(spark, rows) -> set:
    return {tuple(r) for r in segment_buyers(rfm_metrics(buyer_state(_frame(spark, rows)))).collect()}


def test_batches_equal_a_full_run(spark, tmp_path):
    sales = _sales(120)
    last = max(sales, key=lambda s: s[3])
    gone = [s for s in sales if s[0] % 9 == 0 or s == last or s[1] == 3]  # with all of one buyer's
    state = SegmentState(spark, str(tmp_path / "state"))
    assert state.segments().count() == 0
    assert state.apply("first", sale_changes(added=_frame(spark, sales[:70])))
    assert {tuple(r) for r in state.segments().collect()} == _full(spark, sales[:70])
    changes = sale_changes(added=_frame(spark, sales[70:]), removed=_frame(spark, gone))
    assert state.apply("second", changes) and not state.apply("second", changes)
    assert {tuple(r) for r in SegmentState(spark, str(tmp_path / "state")).segments().collect()} == _full(spark, [s for s in sales if s not in gone])


def test_a_batch_that_broke_off_is_applied_once(spark, tmp_path, monkeypatch):
    sales = _sales(30)
    state = SegmentState(spark, str(tmp_path / "state"))
    changes = sale_changes(added=_frame(spark, sales))

    def stop(*_):
        raise OSError("stopped before the log was written")

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(OSError):
            state.apply("first", changes)
    assert not state.applied() and state.apply("first", changes)
    assert {tuple(r) for r in state.segments().collect()} == _full(spark, sales)
