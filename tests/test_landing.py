"""The native delivery layout loads to the same tables as the Parquet feeds."""

import csv
import io
import json
import os
from datetime import date

from paddock.plans.drops import DropLoader
from paddock.sources.feeds import FEEDS, raw_columns
from paddock.sources.readers import LandingFeeds, ParquetFeeds

D1, D2 = "2024-02-01", "2024-02-08"

# Made-up feed rows for two drops (without the drop column).
DIMS = {
    "circuits": [(1, "c1", "Park, North", "Town", "Land", 1.5, -2.25, None, "u")],
    "races": [(10, 2023, 1, 1, "Race A", "2023-03-01", "14:00:00", "u"), (11, 2023, 2, 1, "Race B", "2023-04-01", "\\N", "u")],
    "constructors": [(100, "t", "Team", "X", "u")],
    "drivers": [(1, "a", 44, "AAA", ("Ann", "Able"), "u", "Landish", date(1990, 5, 1)),
                (2, "b", None, "\\N", (None, "Bee"), "u", "Landish", None)],
}
FACT_ROWS = {
    D1: {
        "results": [(1, 10, 1, 100, 1, 1, 1, "1", 1, 25.0, 50, "1:30:00", 5400000, 10, 1, "1:20.1", "200.1", "1"),
                    (2, 10, 2, 100, 2, 2, 2, "2", 2, 18.0, 50, "+1.0", None, 11, 2, "1:20.5", "199.0", "1")],
        "pit_stops": [(10, 1, "1", 12, "14:20:00", "22.5", 22500)],
        "lap_times": [(10, 1, 1, 1, "1:31.000", 91000), (10, 2, 1, 2, "1:32.000", 92000)],
        "qualifying": [(1000, 10, 1, 100, 44, 1, "1:20.0", "1:19.5", "1:19.0")],
    },
    D2: {
        "results": [(3, 11, 1, 100, 1, 1, 2, "2", 2, 18.0, 50, "+2.0", None, 9, 3, "1:21.0", "198.0", "1"),
                    (2, 10, 2, 100, 2, 2, 1, "1", 1, 25.0, 50, "1:30:00", 5400000, 11, 1, "1:20.5", "199.0", "1")],
        "pit_stops": [(11, 1, "1", 20, "14:40:00", "1:02.100", 62100)],
        "lap_times": [(10, 1, 1, 1, "1:30.500", 90500)],
        "qualifying": [(1001, 11, 1, 100, 44, 2, "1:21.0", "", "\\N")],
    },
}


def _jsonable(feed, row):
    out = {}
    for name, value in zip(raw_columns(FEEDS[feed]), row):
        if value is None:
            continue
        if feed == "drivers" and name == "name":
            value = {"forename": value[0], "surname": value[1]}
        if isinstance(value, date):
            value = value.isoformat()
        out[name] = value
    return out


def _csv(rows, header):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    if header:
        w.writerow(header)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return buf.getvalue()


def write_landing(root):
    for d in (D1, D2):
        rows = dict(DIMS, **FACT_ROWS[d])
        for feed, spec in FEEDS.items():
            path = f"{root}/{d}/{spec.landing}"
            fmt = spec.landing_format
            if fmt == "csv_header":
                text, path = _csv(rows[feed], raw_columns(spec)), path
            elif fmt == "csv_folder":
                text, path = _csv(rows[feed], None), f"{path}/part-0.csv"
            elif fmt == "json_lines":
                text = "".join(json.dumps(_jsonable(feed, r)) + "\n" for r in rows[feed])
            elif fmt == "json_multiline":
                text = json.dumps([_jsonable(feed, r) for r in rows[feed]], indent=2)
            else:
                text, path = json.dumps([_jsonable(feed, r) for r in rows[feed]], indent=2), f"{path}/doc-0.json"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8") as f:
                f.write(text)


def write_parquet(spark, root):
    for feed, spec in FEEDS.items():
        rows = []
        for d in (D1, D2):
            src = DIMS[feed] if feed in DIMS else FACT_ROWS[d][feed]
            rows += [tuple(r) + (d,) for r in src]
        spark.createDataFrame(rows, f"{spec.schema}, file_date STRING").write.parquet(f"{root}/{feed}.parquet")


def test_landing_layout_equals_parquet_feeds(spark, scratch):
    write_landing(f"{scratch}/landing")
    write_parquet(spark, f"{scratch}/parquet")
    a = DropLoader(spark, LandingFeeds(f"{scratch}/landing", [D1, D2]), f"{scratch}/wa").run(reports=True)
    b = DropLoader(spark, ParquetFeeds(f"{scratch}/parquet"), f"{scratch}/wb").run(reports=True)
    for name in list(FEEDS) + ["race_results", "driver_standings", "calculated_race_results"]:
        cols = [c for c in a.table(name).columns if c not in ("ingestion_date", "created_date", "updated_date")]
        got = sorted(map(tuple, a.table(name).select(*cols).collect()), key=repr)
        expected = sorted(map(tuple, b.table(name).select(*cols).collect()), key=repr)
        assert got == expected, name
    assert a.table("results").count() == 3
