"""Fee histories against their SQL statement and a hand-made case."""

import datetime
import os
from decimal import Decimal as D

import duckdb

from payback import schemas
from payback.operators import fees
from payback.sources.tables import read_table


def test_history_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW fee_history AS SELECT * FROM read_parquet('{os.path.join(folder, 'fee_history.parquet')}')")
    found = fees.fee_change_history(read_table(spark, folder, "fee_history")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, con.execute(fees.FEE_CHANGE_HISTORY_SQL).fetchall()))


def test_returning_amount_starts_a_period(spark):
    day = [datetime.date(2020 + k, 1, 1) for k in range(4)]
    rows = [("large", "licence_fee", D(a), "one_off", d) for a, d in zip((5, 5, 7, 5), day, strict=True)]
    found = fees.fee_change_history(spark.createDataFrame(rows + rows[:1], schemas.FEE_HISTORY)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.amount_gbp, r.change_gbp) for r in found] == [
        (day[0], day[2], D(5), None),
        (day[2], day[3], D(7), D(2)),
        (day[3], None, D(5), D(-2)),
    ]
