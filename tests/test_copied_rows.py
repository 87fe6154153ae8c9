"""Jobs that rewrite a part of a table copy the rows that stay."""

from pyspark.sql import functions as F

from cadenza.plans import queries as q
from cadenza.plans import warehouse as W
from cadenza.sources.schemas import FACT_WITH_MONTH
from cadenza.sources.store import Change, Store


def _stored_plays(spark, folder) -> Store:
    rows = spark.range(40).select(
        F.col("id").alias("event_id"), F.timestamp_seconds(F.lit(1704067200) + F.pmod(F.col("id") * 7, F.lit(40)) * 86400).alias("started_at")
    )
    store = Store(spark, str(folder), new=True)
    absent = [f for f in FACT_WITH_MONTH.fields if f.name not in ("event_id", "started_at", "month_key")]
    month = (F.year("started_at") * 100 + F.month("started_at")).alias("month_key")
    store.write("fact", rows.select("*", month, *[F.lit(1).cast(f.dataType).alias(f.name) for f in absent]).coalesce(1))
    return store


def test_rows_that_stay_are_copied_in_order_and_an_emptied_month_has_no_part(spark, tmp_path):
    store = _stored_plays(spark, tmp_path)
    before = store.read("fact").collect()
    kept = store.stage_rest("fact", store.parts("fact"), lambda rows: rows.filter("event_id % 3 > 0 and month_key = 202401"))
    assert [p.month_key for p in kept] == [202401]
    after = store.read_parts("fact", kept).collect()
    assert after == [r for r in before if r["event_id"] % 3 and r["month_key"] == 202401]
    store.commit({"fact": Change(kept, "replace")})
    assert store.read("fact").count() == len(after) > 0


def test_refreshes_and_purges_sort_no_row_that_stays(spark, small_dir, monkeypatch):
    """Only recomputed rows are staged, which sorts them."""
    store, sorted_rows, stage = q._incremental_start(spark, small_dir, "few-sorts"), [], Store.stage

    def counted(self, table, df):
        parts = stage(self, table, df)
        sorted_rows.append(self.read_parts(table, parts).count() if table in ("fact", "silver") else 0)
        return parts

    monkeypatch.setattr(Store, "stage", counted)
    W.refresh_window(store)
    day = store.read("fact").filter("date_key = 20240101")
    assert sum(sorted_rows) == day.count() < store.read("fact").count()
    sorted_rows.clear()
    W.erase_events(store, day.select("event_id").limit(2), ("fact", "silver"))
    assert sum(sorted_rows) == 0
