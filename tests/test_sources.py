"""Source reading: declared schemas are enforced, never silently cast."""

import tempfile

import pytest

from cadenza.sources.readers import SchemaMismatch, Sources, read_source, source_profile


def test_a_mistyped_source_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="src-")
    spark.createDataFrame([(1, "x", 3.5)], "plan_id long, plan_code string, monthly_price double").write.parquet(
        f"{folder}/plans.parquet"
    )
    with pytest.raises(SchemaMismatch, match="plan_id is bigint"):
        read_source(spark, folder, "plans")


def test_a_source_missing_a_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="src-")
    spark.createDataFrame([(1,)], "artist_id long").write.parquet(f"{folder}/artists.parquet")
    with pytest.raises(SchemaMismatch, match="missing column artist_name"):
        read_source(spark, folder, "artists")


def test_profile_counts_rows_columns_and_null_cells(spark, small_dir):
    rows = {r["table_name"]: r for r in source_profile(Sources(spark, small_dir)).collect()}
    assert set(rows) == {"playback_events", "subscriptions", "plans", "accounts", "media", "artists", "devices"}
    assert rows["plans"]["column_count"] == 3 and rows["plans"]["null_cells"] == 0
