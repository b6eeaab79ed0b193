"""The streaming current-values table equals the batch revision merge, across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from calibra.operators.revisions import latest_values
from calibra.streaming.revisions import read_current_values, start_current_values_stream

from helpers import rows_of, same_rows
from test_observations import _obs


def test_stream_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    t = [dt.datetime(2024, m, 1) for m in range(1, 7)]
    waves = [
        [("AUT", "2015", "1", t[0]), ("BEL", "2015", "2", t[0]), ("AUT", "2016", "n.a.", t[1])],
        [("AUT", "2015", "5", t[3]), ("BEL", "2015", "9", t[0]), ("CZE", "2015", "", t[2])],
        # an older revision arriving late must not replace the newer one
        [("AUT", "2015", "7", t[2]), ("AUT", "2016", "3", t[1]), ("CZE", "2015", "4", t[2])],
    ]
    frames = [_obs(spark, w) for w in waves]
    schema = frames[0].schema
    ckpt, table = f"{root}/checkpoint", f"{root}/table"
    for i, f in enumerate(frames):
        f.write.parquet(f"{root}/landing/w{i}")
        q = start_current_values_stream(spark, f"{root}/landing/*", table, ckpt, schema)
        q.awaitTermination(120)
        if i == 1:
            # a second run with nothing new must not change the table
            q = start_current_values_stream(spark, f"{root}/landing/*", table, ckpt, schema)
            q.awaitTermination(120)
    got = read_current_values(spark, table)
    union = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = latest_values(union, versions_col=None).select(*got.columns)
    same_rows(rows_of(got), rows_of(want))
    aut = {r.TIME_PERIOD: r.v for r in got.where("REF_AREA = 'AUT'").collect()}
    assert aut == {"2015": 5.0, "2016": 3.0}
