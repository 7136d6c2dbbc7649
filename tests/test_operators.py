from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from paddock.functions.columns import first_word, format_date, full_name, parse_timestamp, second_word
from paddock.operators.changes import (
    ConflictingKeysError,
    assert_unique_keys,
    delete_where,
    restore_missing,
    update_where,
    upsert_all,
    upsert_columns,
)
from paddock.operators.history import VersionedTable, diff_states
from paddock.operators.transforms import first_per_key
from paddock.plans import analysis
from paddock.plans.reports import driver_standings_of, merge_calculated, race_results_batch


def rows(df, *cols):
    """Rows as sorted tuples; nulls sort by their text form."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=repr)


def same(got, expected):
    return got == sorted(expected, key=repr)


def test_upsert_all_replaces_matches_inserts_new_and_never_matches_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "n2")], "k int, v string")
    out = upsert_all(target, source, ["k"])
    assert same(rows(out), [(1, "a"), (2, "B"), (3, "c"), (None, "n"), (None, "n2")])


def test_duplicate_source_keys_are_rejected(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "c")], "k int, v string")
    with pytest.raises(ConflictingKeysError):
        assert_unique_keys(batch, ["k"])
    assert_unique_keys(batch.filter("k = 2"), ["k"])


def test_upsert_columns_updates_inserts_and_deletes(spark):
    target = spark.createDataFrame(
        [(1, "keep", 5, "t1"), (2, "old", 3, "t2"), (3, "gone", 2, "t3")], "k int, name string, pos int, tag string"
    )
    source = spark.createDataFrame([(2, "new", 4), (3, "x", 12), (4, "ins", 1), (5, "skip", None)],
                                   "k int, name string, pos int")
    out = upsert_columns(
        target, source, ["k"],
        update={"pos": F.col("src.pos")},
        insert={"k": F.col("src.k"), "name": F.col("src.name"), "pos": F.col("src.pos")},
        delete_when=~F.coalesce(F.col("src.pos").between(1, 10), F.lit(False)),
    )
    assert same(rows(out), [(1, "keep", 5, "t1"), (2, "old", 4, "t2"), (4, "ins", 1, None)])


def test_update_and_delete_where_treat_null_conditions_as_false(spark):
    df = spark.createDataFrame([(1, 3, 1.0), (2, 12, 0.0), (3, None, 0.5)], "id int, position int, points double")
    up = update_where(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert same(rows(up), [(1, 3, 8.0), (2, 12, 0.0), (3, None, 0.5)])
    assert rows(delete_where(df, F.col("position") > 10), "id") == [(1,), (3,)]


def test_restore_missing_inserts_only_absent_keys(spark):
    now = spark.createDataFrame([(2, "B")], "k int, v string")
    earlier = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert rows(restore_missing(now, earlier, ["k"])) == [(1, "a"), (2, "B")]


def test_first_per_key_is_deterministic(spark):
    df = spark.createDataFrame(
        [(1, 9, "x"), (1, 3, "y"), (1, 3, "a"), (2, None, "z"), (None, 1, "n"), (None, 0, "m")], "k int, o int, v string"
    )
    out = first_per_key(df, ["k"], [("o", "asc_nulls_last"), ("v", "asc_nulls_first")])
    assert same(rows(out), [(1, 3, "a"), (2, None, "z"), (None, 0, "m")])
    hot = spark.range(0, 5000).selectExpr("1 AS k", "id AS o", "CAST(id AS STRING) AS v")
    assert rows(first_per_key(hot, ["k"], [("o", "desc_nulls_last")])) == [(1, 4999, "4999")]


def test_standings_rank_ties_skip_and_null_points_rank_last(spark):
    rr = spark.createDataFrame(
        [
            (2020, "A", "x", 10.0, 1), (2020, "B", "x", 10.0, 1), (2020, "C", "x", 10.0, 2),
            (2020, "D", "x", 12.0, 5), (2020, "E", "x", None, None), (2020, None, "x", 1.0, 3),
        ],
        "race_year int, driver_name string, driver_nationality string, points double, position int",
    )
    out = {r["driver_name"]: (r["total_points"], r["wins"], r["rank"]) for r in driver_standings_of(rr).collect()}
    assert out["D"] == (12.0, 0, 1)
    assert out["A"] == (10.0, 1, 2) and out["B"] == (10.0, 1, 2)
    assert out["C"] == (10.0, 0, 4)
    assert out[None] == (1.0, 0, 5)
    assert out["E"] == (None, 0, 6)


def test_race_results_batch_keeps_lowest_result_id_and_every_unnamed_row(spark):
    from paddock.plans.reports import RACE_RESULTS_SCHEMA
    from paddock.sources.feeds import ddl_columns

    cols = ddl_columns(RACE_RESULTS_SCHEMA)
    base = {c: None for c in cols}

    def row(result_id, name, race):
        r = dict(base, driver_name=name, race_id=race)
        return (result_id, *[r[c] for c in cols])

    joined = spark.createDataFrame(
        [row(5, "A", 1), row(3, "A", 1), row(7, None, 1), row(8, None, 1)],
        "result_id bigint, " + RACE_RESULTS_SCHEMA,
    )
    out = race_results_batch(joined)
    assert out.filter("driver_name = 'A'").count() == 1
    assert out.filter("driver_name IS NULL").count() == 2


def test_calculated_merge_scores_top_ten_and_removes_corrections(spark):
    from paddock.plans.reports import CALCULATED_BATCH_SCHEMA

    now = F.lit("2024-01-01 00:00:00").cast("timestamp")
    b1 = spark.createDataFrame(
        [(2020, "T", 1, "A", 10, 1, 25.0, "d1"), (2020, "T", 2, "B", 10, 10, 1.0, "d1"),
         (2020, "T", 3, "C", 10, 11, 0.0, "d1"), (2020, "T", 4, "D", 10, None, 0.0, "d1"),
         (2020, "T", 5, "E", 10, 3, 15.0, "d1")],
        CALCULATED_BATCH_SCHEMA,
    )
    t1 = merge_calculated(None, b1, now)
    assert rows(t1, "driver_id", "calculated_points") == [(1, 10), (2, 1), (5, 8)]
    b2 = spark.createDataFrame(
        [(2020, "T2", 5, "E2", 10, 12, 0.0, "d2"), (2020, "T2", 1, "A2", 10, 2, 18.0, "d2")], CALCULATED_BATCH_SCHEMA
    )
    t2 = merge_calculated(t1, b2, now)
    got = {r["driver_id"]: r for r in t2.collect()}
    assert sorted(got) == [1, 2]
    assert got[1]["calculated_points"] == 9 and got[1]["driver_name"] == "A" and got[1]["updated_date"] is not None
    assert got[2]["updated_date"] is None


def test_dominance_threshold_applies_before_rank_and_ties_widen_top_k(spark):
    data = [("small", 2020, 10)] * 49 + [("big", 2020, 1)] * 50 + [("big2", 2020, 1)] * 50
    df = spark.createDataFrame(data, "driver_name string, race_year int, calculated_points int")
    ranked = {r["driver_name"]: r["driver_rank"] for r in analysis.driver_dominance_rank(df).collect()}
    assert ranked == {"big": 1, "big2": 1}
    assert analysis.top_drivers_by_year(df, k=1).count() == 2


def test_column_functions_never_raise(spark):
    df = spark.createDataFrame(
        [("2024-03-10", "14:00:00", "Ab", "Cd", "Ab Cd"), ("2024-03-10", "\\N", None, "X", "Ab"),
         ("2024-03-10", "", "A", "B", " lead")],
        "d string, t string, f string, s string, n string",
    )
    out = df.select(
        parse_timestamp(F.col("d"), F.col("t")).alias("ts"), full_name(F.col("f"), F.col("s")).alias("full"),
        first_word(F.col("n")).alias("w1"), second_word(F.col("n")).alias("w2"),
        format_date(F.lit("1975-10-04").cast("date")).alias("fd"),
    ).collect()
    assert out[0]["ts"] == datetime(2024, 3, 10, 14, 0)
    assert out[1]["ts"] is None and out[2]["ts"] is None
    assert out[1]["full"] is None and out[0]["full"] == "Ab Cd"
    assert (out[1]["w1"], out[1]["w2"]) == ("Ab", None)
    assert (out[2]["w1"], out[2]["w2"]) == ("", "lead")
    assert out[0]["fd"] == "04-10-1975"


def test_versioned_table_time_travel(spark, scratch):
    vt = VersionedTable(spark, scratch, "k int, v string", ["k"])

    def t(m):
        return datetime(2024, 1, 1, 0, m, tzinfo=timezone.utc)

    vt.create(t(0))
    src = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    vt.merge(src, {"v": F.col("src.v")}, {"k": F.col("src.k"), "v": F.col("src.v")}, t(1))
    vt.merge(spark.createDataFrame([(2, "B")], "k int, v string"), {"v": F.col("src.v")},
             {"k": F.col("src.k"), "v": F.col("src.v")}, t(2))
    vt.delete_where(F.col("k") == 1, t(3))
    vt.restore_missing(2, t(4))
    assert rows(vt.as_of_version(1)) == [(1, "a"), (2, "b")]
    assert rows(vt.as_of_version(3)) == [(2, "B")]
    assert rows(vt.current()) == [(1, "a"), (2, "B")]
    assert rows(vt.as_of_timestamp(datetime(2024, 1, 1, 0, 3, 30, tzinfo=timezone.utc))) == [(2, "B")]
    hist = rows(vt.commits(), "version", "operation", "inserted", "updated", "deleted")
    assert hist == [(0, "create", 0, 0, 0), (1, "merge", 2, 0, 0), (2, "merge", 0, 1, 0),
                    (3, "delete", 0, 0, 1), (4, "merge", 1, 0, 0)]
    with pytest.raises(ValueError):
        vt.as_of_version(9)
    with pytest.raises(ValueError):
        vt.as_of_timestamp(datetime(2023, 1, 1, tzinfo=timezone.utc))


def test_diff_states_ignores_unchanged_rows(spark):
    old = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(1, None), (2, "c"), (3, "d")], "k int, v string")
    assert same(rows(diff_states(old, new, ["k"])), [(2, "c", "update"), (3, "d", "insert")])
