"""Plan checks: filters reach the scan, reads prune folders, no Python in the plans."""

from pyspark.sql import functions as F

from paddock.operators.transforms import affected_partitions, rows_in_partitions, touched_partition_values
from paddock.plans import analysis, reports
from paddock.plans.reports import driver_standings_of
from paddock.sinks.writers import write_partitioned


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_season_filter_reads_one_folder(spark, scratch):
    df = spark.createDataFrame([(1, 2019), (2, 2019), (3, 2020)], "race_id bigint, race_year int")
    write_partitioned(df, f"{scratch}/races", "race_year")
    one = spark.read.parquet(f"{scratch}/races").filter(F.col("race_year") == 2019)
    plan = plan_of(one)
    assert "PartitionFilters: [isnotnull(race_year" in plan and "(race_year" in plan and "= 2019)" in plan
    assert one.count() == 2


def test_touched_partitions_are_pruned(spark, scratch):
    big = spark.range(0, 2000).select(F.col("id").alias("k"), (F.col("id") % 50).alias("g"))
    write_partitioned(big, f"{scratch}/t", "g")
    table = spark.read.schema("k bigint, g bigint").parquet(f"{scratch}/t")
    batch = spark.createDataFrame([(3,), (7,), (3,)], "g long")
    touched = rows_in_partitions(table, "g", touched_partition_values(batch, "g"))
    plan = plan_of(touched)
    squeezed = plan.replace(" ", "")
    assert "PartitionFilters:[" in squeezed and ("IN(3,7)" in squeezed or "IN(7,3)" in squeezed)
    assert touched.count() == 80
    semi = affected_partitions(table, spark.read.parquet(f"{scratch}/t").filter("g = 3").select("g"), "g")
    assert semi.count() == 40


def test_report_plans_run_without_python(spark):
    rr = spark.createDataFrame(
        [(2020, "A", "x", 10.0, 1)], "race_year int, driver_name string, driver_nationality string, points double, position int"
    )
    calc = spark.createDataFrame([(2020, "A", "T", 5)], "race_year int, driver_name string, team_name string, calculated_points int")
    for df in (driver_standings_of(rr), analysis.top_drivers_by_year(calc), analysis.dominant_teams(calc)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_drop_and_append_equals_dynamic_overwrite(spark):
    from paddock.sinks.writers import drop_partitions_and_append, insert_select, overwrite_catalog_partitions

    spark.sql("CREATE DATABASE IF NOT EXISTS plan_test")
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], "k int, v string, p int")
    new = spark.createDataFrame([(4, "d", 1)], "k int, v string, p int")
    for name in ("x", "y"):
        spark.sql(f"DROP TABLE IF EXISTS plan_test.{name}")
        spark.sql(f"CREATE TABLE plan_test.{name} (k INT, v STRING, p INT) USING parquet PARTITIONED BY (p)")
        insert_select(base, f"plan_test.{name}")
    overwrite_catalog_partitions(spark, new, "plan_test.x")
    drop_partitions_and_append(spark, new, "plan_test.y", "p")

    def read(name):
        return sorted(tuple(r) for r in spark.table(f"plan_test.{name}").select("k", "v", "p").collect())

    assert read("x") == read("y") == [(3, "c", 2), (4, "d", 1)]


def test_a_merge_that_empties_a_partition_removes_it(spark, scratch):
    from paddock.plans.reports import staged_merge
    from paddock.plans.warehouse import Warehouse

    wh = Warehouse(spark, f"{scratch}/wh")
    schema = "k INT, v STRING, race_year INT"
    start = spark.createDataFrame([(1, "a", 2020), (2, "b", 2021), (3, "c", 2022)], schema)
    write_partitioned(start, wh.table_path("t"), "race_year")

    def merged(current):
        nxt = current.filter("race_year = 2021").withColumn("v", F.lit("B"))
        return nxt, [2020, 2021]

    staged_merge(wh, "t", schema, "2024-01-01", "race_year", merged)
    after = sorted(tuple(r) for r in wh.read(wh.table_path("t"), schema).collect())
    assert after == [(2, "B", 2021), (3, "c", 2022)]


def test_results_without_a_driver_name_stay_in_one_pass(spark):
    """A name keeps its lowest result id in a race; rows without a name all stay."""
    columns = "result_id long, " + reports.RACE_RESULTS_SCHEMA
    row = lambda result, name: (result, 1, 2020, "r", None, "c", name, 1, "n", "t", 1, "1", 1, float(result), 1, "d1", None)
    batch = reports.race_results_batch(spark.createDataFrame([row(2, "A"), row(1, "A"), row(3, None), row(3, None)], columns))
    assert sorted((r.driver_name or "", r.points) for r in batch.collect()) == [("", 3.0), ("", 3.0), ("A", 1.0)]
    assert "Union" not in batch._jdf.queryExecution().optimizedPlan().toString()
