"""Publishing behaviour of the monthly refresh: re-runs, empty slices, failed validation."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from memberpulse.operators.validation import ValidationError
from memberpulse.plans import pipeline
from memberpulse.schemas import INPUT_SCHEMAS, MEMBER_EVENTS
from memberpulse.sources.tables import publish_slices, stage_slices
from tests.golden import TABLES, ts, write_tables

AS_OF = "2026-06-30 12:00:00"


def fresh_warehouse(spark, source_dir):
    warehouse = pipeline.Warehouse(tempfile.mkdtemp(prefix="warehouse-"))
    pipeline.init_warehouse(spark, source_dir, warehouse)
    return warehouse


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="golden-"))


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_leaves_same_tables(spark, golden):
    warehouse = fresh_warehouse(spark, golden)
    pipeline.monthly_refresh(spark, golden, warehouse, AS_OF)
    first = (
        snapshot(pipeline.published_expert_bookings(spark, warehouse)),
        snapshot(pipeline.published_member_dim(spark, warehouse)),
        snapshot(pipeline.published_member_events(spark, warehouse)),
    )
    result = pipeline.monthly_refresh(spark, golden, warehouse, AS_OF)
    second = (
        snapshot(pipeline.published_expert_bookings(spark, warehouse)),
        snapshot(pipeline.published_member_dim(spark, warehouse)),
        snapshot(pipeline.published_member_events(spark, warehouse)),
    )
    assert first == second
    assert result.kpis["total_members"].collect()[0][0] == 4


def test_empty_export_still_clears_current_year(spark, golden):
    source = write_tables(spark, tempfile.mkdtemp(prefix="golden-"), {"expert_bookings_raw": []})
    warehouse = fresh_warehouse(spark, source)
    pipeline.refresh_expert_bookings(spark, source, warehouse, AS_OF)
    years = sorted(r.academic_year for r in pipeline.published_expert_bookings(spark, warehouse).collect())
    assert years == ["2024-2025"]


def test_null_year_rows_survive_a_refresh(spark):
    schema, stored = TABLES["expert_bookings"]()
    extra = tuple("n1" if f.name == "unique_id" else None for f in schema.fields)
    source = write_tables(spark, tempfile.mkdtemp(prefix="golden-"), {"expert_bookings": stored + [extra]})
    warehouse = fresh_warehouse(spark, source)
    pipeline.refresh_expert_bookings(spark, source, warehouse, AS_OF)
    ids = sorted(r.unique_id for r in pipeline.published_expert_bookings(spark, warehouse).collect())
    assert ids == ["a0", "a1", "a2", "a2", "n1"]


def test_dimension_survives_a_failed_write_and_serves_running_readers(spark, golden):
    warehouse = fresh_warehouse(spark, golden)
    pipeline.refresh_member_dim(spark, golden, warehouse)
    running = pipeline.published_member_dim(spark, warehouse)
    before = snapshot(running)
    last = max(r.contact_id for r in running.collect())
    failing = running.withColumn(
        "contact_id", F.expr(f"IF(contact_id = '{last}', raise_error('disk full'), contact_id)")
    )
    with pytest.raises(Exception, match="disk full"):
        pipeline.publish_member_dim(spark, failing, warehouse)
    assert snapshot(pipeline.published_member_dim(spark, warehouse)) == before
    with pytest.raises(ValidationError):
        pipeline.publish_member_dim(spark, running.union(running), warehouse)
    assert snapshot(pipeline.published_member_dim(spark, warehouse)) == before
    pipeline.publish_member_dim(spark, running.where(F.col("contact_id") != last), warehouse)
    assert len(snapshot(pipeline.published_member_dim(spark, warehouse))) == len(before) - 1
    assert snapshot(running) == before


def test_failed_validation_publishes_nothing(spark, golden):
    warehouse = fresh_warehouse(spark, golden)
    pipeline.monthly_refresh(spark, golden, warehouse, AS_OF, steps=("bookings", "dimension", "facts"))
    before = snapshot(pipeline.published_member_events(spark, warehouse))
    schema, rows = TABLES["scheduler_bookings"]()
    broken = rows + [tuple(None if f.name == "id" else v for f, v in zip(schema.fields, rows[0]))]
    bad_source = write_tables(spark, tempfile.mkdtemp(prefix="golden-"), {"scheduler_bookings": broken})
    with pytest.raises(ValidationError):
        pipeline.refresh_member_events(spark, bad_source, warehouse)
    assert snapshot(pipeline.published_member_events(spark, warehouse)) == before


def test_other_sources_survive_and_steps_do_not_cascade(spark, golden):
    warehouse = fresh_warehouse(spark, golden)
    legacy = spark.createDataFrame(
        [("legacy_1", "legacy", "1", "booking", None, None, None, ts("2020-01-01 00:00:00"), None)], MEMBER_EVENTS
    )
    publish_slices(spark, warehouse.member_events, stage_slices(legacy, warehouse.member_events, "source_system"))
    pipeline.monthly_refresh(spark, golden, warehouse, AS_OF, steps=("bookings", "dimension", "facts"))
    facts = {r.event_key: r.student_id for r in pipeline.published_member_events(spark, warehouse).collect()}
    assert "legacy_1" in facts and facts["oncehub_1"] == "C1"

    # C1 stops using the address; rebuilding only the dimension keeps the stored link.
    schema, rows = TABLES["member_terms"]()
    moved = [
        tuple("ada@new.example" if (f.name == "preferred_email" and r[0] == "C1") else v
              for f, v in zip(schema.fields, r))
        for r in rows
    ]
    changed = write_tables(spark, tempfile.mkdtemp(prefix="golden-"), {"member_terms": moved})
    pipeline.monthly_refresh(spark, changed, warehouse, AS_OF, steps=("dimension",))
    facts = {r.event_key: r.student_id for r in pipeline.published_member_events(spark, warehouse).collect()}
    assert facts["oncehub_1"] == "C1"
    pipeline.monthly_refresh(spark, changed, warehouse, AS_OF, steps=("facts",))
    facts = {r.event_key: r.student_id for r in pipeline.published_member_events(spark, warehouse).collect()}
    # The address now belongs only to C2 (as a secondary email).
    assert facts["oncehub_1"] == "C2"


def test_unknown_step_is_rejected(spark, golden):
    with pytest.raises(ValueError):
        pipeline.monthly_refresh(spark, golden, pipeline.Warehouse("/nonexistent"), AS_OF, steps=("dim",))


def test_inputs_have_declared_columns():
    assert [f.name for f in INPUT_SCHEMAS["calendar_events"].fields] == ["id", "name", "starts_at"]
