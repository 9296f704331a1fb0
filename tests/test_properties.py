"""Properties of the upsert: replaying it changes nothing, and partitions it does not touch keep their files."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeferry.jobs.upsert import upsert_partitioned
from lakeferry.operators.merge import upsert_merge
from lakeferry.sinks.files import FileTarget

SCHEMA = "id int, v string, day date"
DAYS = [dt.date(2023, 1, d) for d in (1, 2, 3)] + [None]

rows = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", "", None]), st.sampled_from(DAYS)),
                max_size=12)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, batch=rows)
def test_merge_twice_equals_merge_once(spark, target, batch):
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    once = upsert_merge(t, b, ["id"])
    assert bag(upsert_merge(once, b, ["id"])) == bag(once)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if not n.startswith((".", "_")):
                full = os.path.join(root, n)
                out[os.path.relpath(full, path)] = os.stat(full).st_mtime_ns
    return out


def test_untouched_partitions_keep_their_files(spark, scratch_dir):
    target = FileTarget(os.path.join(scratch_dir, "t"), "parquet", ("day",))
    base = [(i, "x", DAYS[i % 4]) for i in range(20)]
    schema = spark.createDataFrame([], SCHEMA).schema
    target.overwrite_partitions(spark.createDataFrame(base, SCHEMA))
    before = _files(target.path)
    batch = spark.createDataFrame([(1, "new", dt.date(2023, 1, 2)), (99, "ins", dt.date(2023, 1, 2))], SCHEMA)
    upsert_partitioned(spark, target, batch, ["id"], schema)
    after = _files(target.path)
    for name, stamp in before.items():
        if not name.startswith("day=2023-01-02"):
            assert after.get(name) == stamp, name
    got = {r.id: r.v for r in target.read(spark, schema).collect()}
    assert got[1] == "new" and got[99] == "ins" and len(got) == 21
    assert target.read(spark, schema).schema == schema
