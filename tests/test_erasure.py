"""An erased driver is gone from every file, as if never delivered."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from paddock.operators.checks import changed_rows
from paddock.plans.drops import DropLoader
from paddock.plans.erasure import erase
from paddock.plans.reports import REPORTS
from paddock.plans.warehouse import LOAD_COLUMNS
from paddock.sources.feeds import FEEDS
from paddock.sources.readers import ParquetFeeds

DRIVER = 1


class OthersOnly(ParquetFeeds):
    def read_all(self, spark, spec):
        rows = super().read_all(spark, spec)
        return rows.filter(~F.col("driverId").eqNullSafe(DRIVER)) if "driverId" in rows.columns else rows


def test_erased_driver(spark, data_dir, scratch):
    feeds = f"{data_dir}/sf0.001"
    loader = DropLoader(spark, ParquetFeeds(feeds), f"{scratch}/all").run(reports=True)
    others = DropLoader(spark, OthersOnly(feeds), f"{scratch}/others").run(reports=True)
    tables = [*FEEDS, *REPORTS]
    before = {t: loader.table(t).count() for t in tables}

    assert all(r.rows_new == r.rows_gone == 0 for r in erase(loader.wh, -5).collect())
    changes = {r.table_name: r for r in erase(loader.wh, DRIVER).collect()}
    assert sorted(changes) == sorted(tables) and changes["results"].rows_gone > 0 and changes["driver_standings"].rows_gone > 0

    def check():
        for t in tables:
            assert changed_rows(others.table(t), loader.table(t), LOAD_COLUMNS) == (0, 0), t
            assert (changes[t].rows_before, changes[t].rows_after) == (before[t], loader.table(t).count()), t

    check()
    for file in glob.glob(f"{scratch}/all/**/*.parquet", recursive=True):
        for column in {"driver_id", "driverId"} & set(pq.read_schema(file).names):
            assert DRIVER not in pq.ParquetFile(file).read([column])[column].to_pylist(), file

    # Loading the last drop again doesn't bring the driver back.
    loader.wh.reopen([loader.last_drop()], "ingest:")
    loader.wh.reopen([loader.last_drop()], "report:")
    loader.run(reports=True)
    check()
