import os

from paddock.sources.feeds import CIRCUITS, LAP_TIMES, PIT_STOPS, QUALIFYING, RESULTS
from paddock.sources.readers import LandingFeeds, read_landing, scan_csv_untyped, scan_json_inferred


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_with_header_binds_by_position_and_keeps_text_placeholders(spark, scratch):
    # Made-up circuit lines for the test; \N stands for a missing value in the source files.
    write(f"{scratch}/c.csv",
          "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
          "1,ref1,\"Park, North\",Town,Land,1.5,-2.25,\\N,u\n"
          "2,ref2,Ring,\\N,Land,oops,3.0,10,u\n")
    rows = {r["circuitId"]: r for r in read_landing(spark, CIRCUITS, f"{scratch}/c.csv").collect()}
    assert rows[1]["name"] == "Park, North" and rows[1]["alt"] is None
    assert rows[2]["location"] == "\\N" and rows[2]["lat"] is None and rows[2]["alt"] == 10


def test_headerless_csv_folder_reads_every_part(spark, scratch):
    write(f"{scratch}/lap_times/part-1.csv", "1,1,1,3,1:31.000,91000\n")
    write(f"{scratch}/lap_times/part-2.csv", "1,1,2,2,1:30.500,90500\n1,2,1,\\N,\\N,\n")
    df = read_landing(spark, LAP_TIMES, f"{scratch}/lap_times")
    assert df.count() == 3
    odd = df.filter("driverId = 2").first()
    assert odd["position"] is None and odd["time"] == "\\N" and odd["milliseconds"] is None


def test_json_lines_bad_values_become_null_and_bad_lines_all_null(spark, scratch):
    write(f"{scratch}/results.json",
          '{"resultId": 1, "raceId": 2, "driverId": 3, "points": 4.5, "position": "\\\\N"}\n'
          "this is not json\n"
          '{"resultId": 2, "raceId": 2, "driverId": 4, "points": 10.0, "number": "3"}\n')
    rows = read_landing(spark, RESULTS, f"{scratch}/results.json").collect()
    assert len(rows) == 3
    first = [r for r in rows if r["resultId"] == 1][0]
    assert first["points"] == 4.5 and first["position"] is None
    assert sum(1 for r in rows if all(v is None for v in r)) == 1


def test_multiline_json_documents(spark, scratch):
    write(f"{scratch}/pit_stops.json",
          '[\n  {"raceId": 1, "driverId": 2, "stop": "1", "lap": 10, "duration": "22.5"},\n'
          '  {"driverId": 3, "raceId": 1, "stop": "2", "lap": 20, "duration": "1:02.100"}\n]\n')
    df = read_landing(spark, PIT_STOPS, f"{scratch}/pit_stops.json")
    assert sorted(r["driverId"] for r in df.collect()) == [2, 3]
    write(f"{scratch}/qualifying/q1.json", '[{"qualifyId": 1, "raceId": 1, "driverId": 1, "q1": "1:20.1"}]')
    write(f"{scratch}/qualifying/q2.json", '[{"qualifyId": 2, "raceId": 1, "driverId": 2, "q1": ""}]')
    q = read_landing(spark, QUALIFYING, f"{scratch}/qualifying")
    assert sorted((r["qualifyId"], r["q1"]) for r in q.collect()) == [(1, "1:20.1"), (2, "")]


def test_landing_feeds_add_the_drop_date(spark, scratch):
    write(f"{scratch}/2024-01-01/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n7,r,n,l,c,1,2,3,u\n")
    src = LandingFeeds(scratch, ["2024-01-01"])
    row = src.read(spark, CIRCUITS, "2024-01-01").first()
    assert row["circuitId"] == 7 and row["file_date"] == "2024-01-01"


def test_untyped_csv_and_inferred_json(spark, scratch):
    write(f"{scratch}/u.csv", "a,b\n1,\n")
    rows = scan_csv_untyped(spark, f"{scratch}/u.csv").collect()
    assert [tuple(r) for r in rows] == [("a", "b"), ("1", None)]
    write(f"{scratch}/d.json", '{"driverId": 1, "dob": "1990-01-02", "name": {"forename": "A", "surname": "B"}}\n')
    df = scan_json_inferred(spark, f"{scratch}/d.json")
    assert df.columns == ["dob", "driverId", "name"]
    assert dict(df.dtypes)["driverId"] == "bigint" and dict(df.dtypes)["dob"] == "string"


def test_external_tables_over_raw_files(spark, scratch):
    from paddock.sources.catalog import external_csv_table, external_json_table

    write(f"{scratch}/raw/c.csv", "circuitId,circuitRef\n1,a\n2,b\n")
    write(f"{scratch}/rawj/r.json", '[{"raceId": 1, "date": "2020-01-01"}, {"raceId": 2, "date": "\\\\N"}]')
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_test")
    spark.sql("DROP TABLE IF EXISTS raw_test.c")
    spark.sql("DROP TABLE IF EXISTS raw_test.r")
    c = external_csv_table(spark, "raw_test.c", f"{scratch}/raw", "circuitId INT, circuitRef STRING")
    assert sorted(tuple(r) for r in c.collect()) == [(1, "a"), (2, "b")]
    r = external_json_table(spark, "raw_test.r", f"{scratch}/rawj", "raceId INT, date DATE", multiline=True)
    got = {row["raceId"]: row["date"] for row in r.collect()}
    assert got[2] is None and str(got[1]) == "2020-01-01"
    spark.sql("DROP TABLE raw_test.c")
    assert os.path.exists(f"{scratch}/raw/c.csv")
