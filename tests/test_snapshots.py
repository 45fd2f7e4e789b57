"""Changes between stored versions of bars, and percentiles merged from stored sketches."""

import datetime as dt
import random

import numpy as np
from lendwise.sources import snapshots

BARS = "ticker string, bar_date date, close double, volume bigint"


def test_changes_equal_a_full_comparison(spark, scratch_dir):
    rng = random.Random(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    old = {(t, d): (rng.choice([None, 1.5, 2.5]), rng.choice([None, 10])) for t in ["A", "a", "B.C", None] for d in [*days, None]}
    new = dict(old)
    del new["A", days[3]], new[None, days[5]]
    new |= {("A", days[40]): (99.0, 1), ("B.C", None): (None, 7), (None, None): (7.0, None), ("NEW", days[41]): (None, None)}
    new["a", days[0]], old["a", days[0]] = (1.0, None), (None, 1)
    for name, rows in (("old", old), ("new", new)):
        snapshots.write_snapshot(spark.createDataFrame([(*k, *v) for k, v in rows.items()], BARS), f"{scratch_dir}/{name}")
    paths = f"{scratch_dir}/old", f"{scratch_dir}/new"
    kinds = {(True, True): "changed", (True, False): "deleted", (False, True): "inserted"}
    nothing = (None, None)
    expected = {(*k, kinds[k in old, k in new], *(x for pair in zip(old.get(k, nothing), new.get(k, nothing)) for x in pair))
                for k in old.keys() | new.keys() if (k in old, old.get(k)) != (k in new, new.get(k))}
    found = [tuple(r) for r in snapshots.snapshot_changes(spark, *paths).collect()]
    assert len(found) == len(expected) == 7 and set(found) == expected
    months = {r.month for r in snapshots.differing_blocks(spark, *paths).collect()}
    assert months == {"2024-01", "2024-02", snapshots.NO_MONTH}  # bars of other months aren't compared
    assert snapshots.snapshot_changes(spark, paths[0], paths[0]).count() == 0
