"""Operators on small hand-built tables: ties, zeros, NULLs and repeated keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabulon.operators.cell_table import CellTable
from tabulon.operators import cells as cell_ops
from tabulon.operators import indicators, joins
from tabulon.operators.reshape import first_by, pivot_years
from tests.helpers import before_shuffle, observations, obs_row


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_current_cells_latest_revision_wins_and_codes_are_cleaned(spark):
    rows = [
        obs_row(1, 0, "T", "2024", "11", "10", minutes=1),
        obs_row(1, 0, "T", "2024", "11", "10", minutes=1),  # landed twice
        obs_row(2, 0, "T", "2024 ", "'11 ", "12", minutes=5),  # later revision, dirty code and period
        obs_row(3, 0, "T", "2024", "11", "x", minutes=3),
    ]
    c = cell_ops.current_cell_values(observations(spark, rows)).collect()
    assert len(c) == 1
    assert (c[0]["C1"], c[0]["PRD_DE"], c[0]["DT"], c[0]["value"], c[0]["request_seq"]) == ("11", "2024", "12", 12.0, 2)


def test_ties_on_load_time_go_to_larger_request_then_position(spark):
    rows = [obs_row(5, 1, "T", "2024", "11", "1"), obs_row(5, 2, "T", "2024", "11", "2"), obs_row(4, 9, "T", "2024", "11", "3")]
    (r,) = cell_ops.current_cell_values(observations(spark, rows)).collect()
    assert r["DT"] == "2"


def test_first_per_key_first_value_and_first_row(spark):
    rows = [obs_row(1, 0, "T", "2024", "11", None, minutes=0), obs_row(1, 1, "T", "2024", "11", "5", minutes=1),
            obs_row(1, 2, "T", "2024", "11", "7", minutes=2)]
    (r,) = cell_ops.first_per_key(observations(spark, rows)).collect()
    assert (r["first_value"], r["first_row_value"]) == (5.0, None)


def test_revision_history_counts_null_as_a_text(spark):
    rows = [obs_row(1, 0, "T", "2024", "11", "1", minutes=0), obs_row(2, 0, "T", "2024", "11", None, minutes=1),
            obs_row(3, 0, "T", "2024", "11", "1", minutes=2), obs_row(3, 0, "T", "2024", "11", "1", minutes=2),
            obs_row(4, 0, "T", "2024", "22", "9")]
    (r,) = cell_ops.revision_history(observations(spark, rows)).collect()
    assert (r["versions"], r["rows"], r["first_dt"], r["last_dt"]) == (2, 4, "1", "1")


def test_cell_table_batches_in_any_order_equal_one_run(spark, scratch):
    rows = [obs_row(i, j, "T", str(2020 + j % 3), f"{11 + i % 4}", str(i * 10 + j), minutes=(i * 7 + j) % 13)
            for i in range(6) for j in range(5)]
    obs = observations(spark, rows)
    whole = sorted(map(tuple, cell_ops.current_cell_values(obs).collect()))
    table = CellTable(spark, f"{scratch}/cells")
    for seq in (3, 0, 5, 1, 4, 2):
        assert table.merge(obs.where(F.col("request_seq") == seq), f"b{seq}")
    assert not table.merge(obs.where(F.col("request_seq") == 3), "b3")  # a replay changes nothing
    assert sorted(map(tuple, table.current().collect())) == whole


def test_share_of_total_uses_the_stored_total(spark):
    c = spark.createDataFrame(
        [("T", "I", "00", None, None, "2024", 200.0), ("T", "I", "11", None, None, "2024", 50.0),
         ("T", "I", "21", None, None, "2024", 30.0), ("T", "I", "31", None, None, "2024", None),
         ("U", "I", "11", None, None, "2024", 5.0), ("V", "I", "00", None, None, "2024", 0.0),
         ("V", "I", "11", None, None, "2024", 1.0)],
        "TBL_ID string, ITM_ID string, C1 string, C2 string, C3 string, PRD_DE string, value double",
    )
    got = {(r["TBL_ID"], r["C1"]): r["share"] for r in indicators.share_of_total(c).collect()}
    assert got == {("T", "11"): 25.0, ("T", "21"): 15.0, ("T", "31"): None, ("U", "11"): None, ("V", "11"): None}


def test_competition_rank_leaves_total_and_nulls_unranked(spark):
    c = spark.createDataFrame([("00", 100.0), ("a", 40.0), ("b", 25.0), ("c", 25.0), ("d", 10.0), ("e", None)],
                              "C1 string, value double").withColumn("T", F.lit("t"))
    r = c.withColumn("rank", indicators.competition_rank("value", ["T"], F.col("C1") != "00"))
    assert as_dict(r, "C1", "rank") == {"00": None, "a": 1, "b": 2, "c": 2, "d": 4, "e": None}


def test_growth_change_and_stage_formulas(spark):
    df = spark.createDataFrame([(100.0, 121.0), (0.0, 5.0), (-4.0, 8.0), (-10.0, 20.0), (80.0, 100.0)], "s double, e double")
    got = df.select(
        indicators.cagr("s", "e", 2).alias("g2"), indicators.annual_change("s", "e", 4).alias("a"),
        indicators.percent_change("s", "e").alias("p"), indicators.difference("s", "e").alias("d"),
    ).collect()
    assert [r["g2"] for r in got] == [10.0, None, None, None, 11.8]
    assert [r["a"] for r in got][3] == 7.5
    assert [r["p"] for r in got] == [21.0, None, -300.0, -300.0, 25.0]
    assert [r["d"] for r in got][4] == 20.0
    bands = spark.createDataFrame([(v,) for v in (0.19, 0.2, 0.5, 1.0, 1.5, None)], "r double")
    assert [r[0] for r in bands.select(indicators.classify_bands("r")).collect()] == [
        "고위험", "위험진입", "주의단계", "보통", "저위험", None]


def test_ratio_of_sums_null_on_missing_side_or_zero(spark):
    c = spark.createDataFrame([("g1", "n", 5.0), ("g1", "d", 0.0), ("g2", "n", 5.0), ("g3", "n", None), ("g3", "d", 4.0)],
                              "g string, side string, value double")
    r = indicators.ratio_of_sums(c, ["g"], F.col("side") == "n", F.col("side") == "d")
    got = {x["g"]: (x["num"], x["den"], x["ratio"]) for x in r.collect()}
    assert got == {"g1": (5.0, 0.0, None), "g2": (5.0, None, None), "g3": (0.0, 4.0, 0.0)}


def test_align_metrics_null_keys_match(spark):
    c = spark.createDataFrame([(None, "T1", 10.0, 1), (None, "T2", 4.0, 2), ("11", "T1", 3.0, 1), ("11", "T1", 5.0, 0)],
                              "C1 string, ITM_ID string, value double, o int")
    a = joins.align_metrics(c, ["C1"], [("pop", F.col("ITM_ID") == "T1"), ("hh", F.col("ITM_ID") == "T2")], order=["o"])
    got = {r["C1"]: (r["pop"], r["hh"]) for r in a.collect()}
    assert got == {None: (10.0, 4.0), "11": (5.0, None)}


def test_derive_metrics_sees_rounded_results(spark):
    df = spark.createDataFrame([(10.0, 3.0), (5.0, 0.0), (None, 2.0)], "pop double, hh double")
    out = joins.derive_metrics(df, [("per_hh", "try_divide(pop, hh)", 2), ("check", "per_hh * hh", None)]).collect()
    assert [(r["per_hh"], r["check"]) for r in out] == [(3.33, 3.33 * 3.0), (None, None), (None, None)]


def test_conform_to_spine_fills_absent_members(spark):
    c = spark.createDataFrame([("t", "00", "2024", 9.0), ("t", "99", "2024", 1.0)], "T string, C1 string, PRD_DE string, value double")
    groups = spark.createDataFrame([("t",)], "T string")
    spine = spark.createDataFrame([("00", 1), ("11", 2)], "member string, row_order int")
    out = joins.conform_to_spine(c, groups, ["T"], "C1", spine, ["2024"])
    got = {r["member"]: (r["row_order"], r["value"]) for r in out.collect()}
    assert got == {"00": (1, 9.0), "11": (2, None)}


def test_spine_of_many_members(spark):
    c = spark.createDataFrame([("t", "00005", "2024", 9.0)], "T string, C1 string, PRD_DE string, value double")
    spine = joins.numbered_spine(spark.range(10_001).selectExpr("lpad(id, 5, '0')"))
    out = joins.conform_to_spine(c, c.select("T"), ["T"], "C1", spine, ["2024"])
    assert out.count() == 10_001
    assert [(r.member, r.row_order) for r in out.where("value is not null").collect()] == [("00005", 6)]


def test_zip_lists_pads_shorter_side(spark):
    left = spark.createDataFrame([("t", "b"), ("t", "a")], "T string, l string")
    right = spark.createDataFrame([("t", "x")], "T string, r string")
    got = sorted((r["pos"], r["l"], r["r"]) for r in joins.zip_lists(left, right, ["T"], "l", "r").collect())
    assert got == [(1, "a", "x"), (2, "b", None)]


def test_pivot_first_non_null_by_order(spark):
    c = spark.createDataFrame([("k", "2024", None, 1), ("k", "2024", 5.0, 2), ("k", "2023", 7.0, 1)],
                              "k string, PRD_DE string, value double, o int")
    (r,) = pivot_years(c, ["k"], [2023, 2024], [F.col("o")]).collect()
    assert (r["y2023"], r["y2024"]) == (7.0, 5.0)
    (r,) = c.groupBy("k").agg(first_by("value", [F.col("o")], F.col("PRD_DE") == "2024", False).alias("v")).collect()
    assert r["v"] is None


def test_dedupe_records_moves_rows_before_aggregating(spark):
    obs = observations(spark, [obs_row(1, 0, "T", "2024", "11", "1")])
    assert "Aggregate" not in before_shuffle(cell_ops.dedupe_records(obs))


def test_revision_history_moves_rows_before_aggregating(spark):
    obs = observations(spark, [obs_row(1, 0, "T", "2024", "11", "1")])
    assert "Aggregate" not in before_shuffle(cell_ops.revision_history(obs))


def test_first_per_key_moves_rows_before_aggregating(spark):
    obs = observations(spark, [obs_row(1, 0, "T", "2024", "11", "1")])
    assert "Aggregate" not in before_shuffle(cell_ops.first_per_key(obs))
