"""The stored cell table: batches in any order, untouched buckets, two writers at once, new files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tabulon.operators import cells as cell_ops
from tabulon.operators.cell_table import CellTable, current_cells_with_history
from tabulon.plans import metrics, reports
from tabulon.plans.common import cell_table, cells, table_traits
from tests.conftest import data_dir
from tests.helpers import before_shuffle, obs_row, observations


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def many(spark, seq=0, minutes=0):
    return observations(spark, [
        obs_row(seq, 10 * t + a, f"T{t}", "2024", f"{a:02d}", None if a == 3 else str(a + seq), minutes=minutes)
        for t in range(4) for a in range(10)
    ])


def test_monthly_batches_newest_first_equal_one_run(spark, scratch):
    obs = spark.read.parquet(f"{data_dir('odd')}/observations.parquet")
    month = F.date_format("loaded_at", "yyyy-MM")
    months = sorted((r[0] for r in obs.select(month).distinct().collect()), reverse=True)[:5]
    obs = obs.where(month.isin(months))
    table = CellTable(spark, scratch + "/t", buckets=4)
    for m in [*months, months[1]]:
        assert table.merge(obs.where(month == m), f"{m} {len(table.store.head().changes) if table.store.head() else 0}")
    assert rows(table.current()) == rows(cell_ops.current_cell_values(obs))
    assert rows(table.current_cells()) == rows(current_cells_with_history(obs))


def test_small_batch_leaves_other_buckets_alone(spark, scratch):
    table = CellTable(spark, scratch + "/t", buckets=16)
    table.merge(many(spark), "first")
    before = table.store.head().folders
    one = observations(spark, [obs_row(9, 0, "T1", "2024", "05", "77", minutes=5)])
    assert table.merge(one, "second") and not table.merge(one, "second")
    after = table.store.head().folders
    assert len(before) > 8 and sum(before[b] != after[b] for b in before) == 1
    assert rows(table.current()) == rows(cell_ops.current_cell_values(many(spark).union(one)))


def test_two_merges_from_one_state_both_count(spark, scratch):
    table = CellTable(spark, scratch + "/t", buckets=2)
    table.merge(many(spark), "first")
    late, early = many(spark, 2, 8), many(spark, 1, 3)
    replace, other = table.store.replace, CellTable(spark, scratch + "/t")

    def overtaken(*args, **kwargs):
        other.merge(late, "late")
        return replace(*args, **kwargs)

    table.store.replace = overtaken
    assert table.merge(early, "early")
    assert table.store.head().changes == ["first", "late", "early"]
    with ThreadPoolExecutor(3) as pool:
        done = pool.map(lambda n: CellTable(spark, scratch + "/t").merge(many(spark, n, n), f"b{n}"), (11, 12, 13))
        assert all(done)
    whole = many(spark)
    for n, minutes in ((2, 8), (1, 3), (11, 11), (12, 12), (13, 13)):
        whole = whole.union(many(spark, n, minutes))
    assert rows(table.current()) == rows(cell_ops.current_cell_values(whole))


def test_empty_batches(spark, scratch):
    table = CellTable(spark, scratch + "/t", buckets=2)
    assert table.merge(many(spark).limit(0), "none") and table.current().count() == 0
    assert table.merge(many(spark), "some") and table.merge(many(spark).limit(0), "none again")
    assert table.current().count() == 40


def test_stored_table_takes_in_new_files_only(spark, scratch):
    path = f"{scratch}/observations.parquet"
    many(spark).write.parquet(path)
    first = cell_table(spark, scratch)
    assert cell_table(spark, scratch).store.path == first.store.path
    observations(spark, [obs_row(9, 0, "T1", "2024", "05", "77", minutes=5)]).write.mode("append").parquet(path)
    second = cell_table(spark, scratch)
    kept = set(first.store.head().folders.values()) & set(second.store.head().folders.values())
    assert len(kept) == len(first.store.head().folders) - 1
    assert rows(cells(spark, scratch)) == rows(current_cells_with_history(spark.read.parquet(path)))
    # Files that were replaced: nothing of the old ones may stay.
    many(spark, 1).write.mode("overwrite").parquet(path)
    assert rows(cells(spark, scratch)) == rows(current_cells_with_history(spark.read.parquet(path)))


def test_rows_of_a_file_split_are_not_sorted_before_the_shuffle(spark):
    obs = observations(spark, [obs_row(1, 0, "T", "2024", "11", "1")])
    assert "Aggregate" not in before_shuffle(current_cells_with_history(obs))
    assert "SortAggregate" not in before_shuffle(table_traits(current_cells_with_history(obs).localCheckpoint()))


def test_changed_cells_are_compared_in_as_many_tasks_as_rows_need(spark, scratch, tasks):
    table = CellTable(spark, scratch + "/t", buckets=2)
    table.merge(many(spark), "first")
    before = table.store.head()
    table.merge(observations(spark, [obs_row(9, 0, "T1", "2024", "05", "77", minutes=5)]), "second")
    tasks.clear()
    changed = table.changed_cells(before, table.store.head())
    assert "Aggregate" not in before_shuffle(changed) and tasks[0] > spark.sparkContext.defaultParallelism
    assert [(r.TBL_ID, r.C1, r.before, r.after) for r in changed.collect()] == [("T1", "05", "5", "77")]


@pytest.fixture
def tasks(monkeypatch):
    """The numbers of tasks into which rows are dealt, with room for two rows in each."""
    found, deal = [], cell_ops.dealt

    def dealt(*args, **options):
        rows = deal(*args, **options)
        found.append(rows.rdd.getNumPartitions())
        return rows

    monkeypatch.setattr(cell_ops, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(cell_ops, "dealt", dealt)
    return found


@pytest.mark.parametrize("report", [
    metrics.conform_to_spine,
    reports.rank_and_metric_block_summary,
    reports.hierarchy_timeseries_summary,
    reports.age_distribution_summary,
    reports.quarterly_facility_report,
])
def test_cells_of_a_report_are_merged_in_as_many_tasks_as_rows_need(spark, scratch, tasks, report):
    many(spark).write.parquet(f"{scratch}/observations.parquet")
    for name in ("areas", "hierarchy_codes", "member_sets"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    report(spark, scratch).collect()
    assert tasks[0] == 20
