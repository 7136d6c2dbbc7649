from datetime import datetime, timezone

from pyspark.sql import functions as F

from paddock.functions.columns import string_concat
from paddock.operators.checks import count_rows, global_totals, group_totals, reconcile_counts
from paddock.operators.history import VersionedTable
from paddock.operators.transforms import cast_to_schema, flatten_struct, partition_column_last, rename_columns
from paddock.sinks import writers
from paddock.sinks.views import global_temp_view, parameterized_sql, temp_view


def test_catalog_partition_overwrite_keeps_other_partitions_and_restores_the_session_mode(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_test")
    spark.sql("DROP TABLE IF EXISTS sink_test.t")
    spark.sql("CREATE TABLE sink_test.t (k INT, v STRING, p INT) USING parquet PARTITIONED BY (p)")
    writers.insert_select(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "k int, v string, p int"), "sink_test.t")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    writers.overwrite_catalog_partitions(spark, spark.createDataFrame([(3, "c", 1)], "k int, v string, p int"), "sink_test.t")
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    assert sorted(tuple(r) for r in spark.table("sink_test.t").collect()) == [(2, "b", 2), (3, "c", 1)]


def test_create_if_absent_and_path_writes(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_test")
    spark.sql("DROP TABLE IF EXISTS sink_test.once")
    first = spark.createDataFrame([(1,)], "k int")
    assert writers.create_table_as_select(spark, "sink_test.once", first)
    assert not writers.create_table_as_select(spark, "sink_test.once", spark.createDataFrame([(2,)], "k int"))
    assert [r[0] for r in spark.table("sink_test.once").collect()] == [1]
    writers.write_path(first, f"{scratch}/p")
    try:
        writers.write_path(first, f"{scratch}/p", "error")
        refused = False
    except Exception:
        refused = True
    assert refused and spark.read.parquet(f"{scratch}/p").count() == 1
    writers.write_partitioned(spark.createDataFrame([(1, 5), (2, 6)], "k int, p int"), f"{scratch}/q", "p")
    assert writers.list_partition_values(spark, f"{scratch}/q", "p") == ["5", "6"]


def test_views_and_bound_parameters(spark):
    df = spark.createDataFrame([(2019, "a"), (2020, "b")], "race_year int, name string")
    temp_view(df, "v_years")
    global_temp_view(df, "gv_years")
    assert spark.newSession().table("global_temp.gv_years").count() == 2
    got = parameterized_sql(spark, "SELECT name FROM {t} WHERE race_year = :y", {"y": 2020}, t=df).collect()
    assert [r[0] for r in got] == ["b"]
    try:
        rows = parameterized_sql(spark, "SELECT name FROM {t} WHERE race_year = :y", {"y": "2020 OR 1=1"}, t=df).collect()
    except Exception:
        rows = []
    assert rows == []


def test_shaping_helpers(spark):
    df = spark.createDataFrame([(1, ("A", "B"), 7)], "id int, name struct<forename:string,surname:string>, p int")
    flat = flatten_struct(df, "name")
    assert flat.columns == ["id", "p", "forename", "surname"]
    assert partition_column_last(df, "id").columns == ["name", "p", "id"]
    assert rename_columns(df, {"id": "driver_id"}).columns[0] == "driver_id"
    cast = cast_to_schema(spark.createDataFrame([("3", 1)], "a string, b long"), "b int, a int")
    assert cast.dtypes == [("b", "int"), ("a", "int")] and tuple(cast.first()) == (1, 3)


def test_aggregate_helpers(spark):
    df = spark.createDataFrame(
        [("x", 2020, 1, 10.0), ("x", 2020, 2, 5.0), ("y", 2021, 1, None)], "d string, y int, race int, points double"
    )
    assert count_rows(df).first()[0] == 3
    assert tuple(global_totals(df, F.col("d") == "x", "points", "race").first()) == (15.0, 2)
    grouped = [tuple(r) for r in group_totals(df, ["d"], "points", "race").collect()]
    assert sorted(grouped, key=repr) == sorted([("x", 15.0, 2), ("y", None, 1)], key=repr)
    assert tuple(reconcile_counts(df.limit(1), df).first()) == (1, 3)


def test_seeded_history_reads_back_as_the_table(spark, scratch):
    races = spark.createDataFrame([(1, 2020, None), (2, 2021, "x")], "race_id bigint, race_year int, name string")
    vt = VersionedTable(spark, scratch, "race_id bigint, race_year int, name string", ["race_id"])
    changes = vt.seed(races, datetime(2024, 7, 1, tzinfo=timezone.utc))
    assert changes.filter("version = 0 AND operation = 'insert'").count() == 2
    assert sorted(map(tuple, vt.as_of_version(0).collect()), key=repr) == sorted(map(tuple, races.collect()), key=repr)


def test_a_partitioned_folder_registers_with_its_rows(spark, scratch):
    writers.write_partitioned(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "n INT, part STRING"), scratch, "part")
    spark.sql("DROP TABLE IF EXISTS registered_parts")
    writers.register_external_table(spark, "registered_parts", scratch)
    assert spark.table("registered_parts").count() == 3
    spark.sql("DROP TABLE registered_parts")


def test_a_plain_word_between_columns_is_text(spark):
    row = spark.range(1).select(string_concat(F.lit("x"), "and", F.lit("y")).alias("s")).first()
    assert row.s == "xandy"
