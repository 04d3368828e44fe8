"""Properties checked against brute-force models on small generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from punchflow.operators.resolve import resolve_ids
from punchflow.operators.sequence import number_rows
from punchflow.operators.upsert import PUNCH_COLUMNS, VALUE_COLUMNS, classify
from punchflow.streaming.punch_dedup import drop_reuploads

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2026, 6, 1)
USERS = st.sampled_from(["50001", "60002", "", "70003T"])
TIMES = st.integers(0, 4).map(lambda h: T0 + dt.timedelta(hours=h))
PUNCH_SCHEMA = ("log_id bigint, device_id bigint, user_id string, log_date timestamp_ntz, log_type string, "
                "source_created_date timestamp_ntz, source_log_id string")
WINNER_SCHEMA = ("device_id bigint, user_id string, log_date timestamp_ntz, log_type string, "
                 "source_created_date timestamp_ntz, source_log_id string, _source_id bigint")


def _model_merge(existing, winners, base):
    """Upsert by (user, time) written out in plain Python."""
    wkeys = {(w[1], w[2]): w for w in winners}
    kept = []
    for e in existing:
        w = wkeys.get((e[2], e[3]))
        if w is None or tuple(e[1:]) == tuple(w[:6]):
            kept.append(tuple(e))
    identical = {tuple(e[1:]) for e in kept}
    fresh = [w for w in sorted(winners, key=lambda w: w[6]) if tuple(w[:6]) not in identical]
    return sorted(kept, key=str) + [(base + i + 1, *w[:6]) for i, w in enumerate(fresh)]


def merge(existing, winners, base):
    """(rows that stay, new rows with ids) after the upsert."""
    rows = classify(existing, winners)
    fresh = number_rows(rows.where("change = 'insert'").drop("log_id"), ["_source_id"], "log_id", base=base)
    return rows.where("change = 'keep'").select(*PUNCH_COLUMNS), fresh.select(*PUNCH_COLUMNS)


@SETTINGS
@given(existing=st.lists(st.tuples(USERS, TIMES, st.sampled_from(["in", "out", None])), max_size=8),
       incoming=st.lists(st.tuples(USERS, TIMES, st.sampled_from(["in", "out", None])), max_size=8))
def test_upsert_matches_model_and_is_idempotent(spark, existing, incoming):
    e_rows = [(i + 1, 7, u, t, lt, T0, str(100 + i)) for i, (u, t, lt) in enumerate(existing)]
    w_by_key = {}
    for j, (u, t, lt) in enumerate(incoming):
        w_by_key[(u, t)] = (7, u, t, lt, T0, str(200 + j), 200 + j)
    winners = list(w_by_key.values())
    base = max([r[0] for r in e_rows], default=0)
    ex = spark.createDataFrame(e_rows, PUNCH_SCHEMA)
    wn = spark.createDataFrame(winners, WINNER_SCHEMA)
    kept, fresh = merge(ex, wn, base)
    got = sorted(map(tuple, kept.collect()), key=str) + sorted(map(tuple, fresh.collect()), key=lambda r: r[0])
    assert got == _model_merge(e_rows, winners, base)
    again_kept, again_fresh = merge(kept.unionByName(fresh).select(*PUNCH_COLUMNS), wn, base + 100)
    assert again_fresh.count() == 0
    assert sorted(map(tuple, again_kept.collect()), key=str) == sorted(got, key=str)
    assert set(VALUE_COLUMNS) < set(PUNCH_COLUMNS)


@SETTINGS
@given(values=st.lists(st.integers(-50, 50), min_size=0, max_size=40), parts=st.integers(1, 6),
       base=st.integers(0, 1000))
def test_numbering_is_dense_and_ordered(spark, values, parts, base):
    rows = [(v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "v int, i int").repartition(parts)
    got = sorted((r.n, r.v, r.i) for r in number_rows(df, ["v", "i"], "n", base=base).collect())
    expected = [(base + k + 1, v, i) for k, (v, i) in enumerate(sorted(rows))]
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", None]), st.integers(0, 1), st.integers(0, 200)),
                     max_size=12))
def test_reupload_suppression_matches_model(spark, rows):
    horizon = dt.timedelta(days=3)
    data = []
    for i, (u, k, hours) in enumerate(sorted(rows, key=lambda r: r[2])):
        data.append((i + 1, 1, u, T0 + dt.timedelta(hours=k), "in", T0 + dt.timedelta(hours=hours), 2026, 6))
    schema = ("device_log_id bigint, device_id bigint, user_id string, log_date timestamp_ntz, log_type string, "
              "created_date timestamp_ntz, shard_year int, shard_month int")
    df = spark.createDataFrame(data, schema)
    got = sorted(r.device_log_id for r in drop_reuploads(df, df, horizon).collect())
    expected = sorted(r[0] for r in data if not any(
        s[2] == r[2] and s[3] == r[3] and s[0] < r[0] and dt.timedelta(0) <= r[5] - s[5] <= horizon for s in data))
    assert got == expected


@SETTINGS
@given(ids=st.lists(st.sampled_from(["a", "b", "c", "d"]), max_size=10),
       keys=st.lists(st.sampled_from(["a", "b", "x"]), unique=True, max_size=3))
def test_mapped_plus_unmapped_is_the_input(spark, ids, keys):
    src = spark.createDataFrame([(i,) for i in ids], "eng_id string")
    mapping = spark.createDataFrame([(k, k.upper()) for k in keys], "employee_id string, new_e_code string")
    out = resolve_ids(src, "eng_id", mapping, "employee_id", one_code_per_key=False).collect()
    assert sorted(r.eng_id for r in out) == sorted(ids)
    assert all(r.employee_id == (r.eng_id.upper() if r.is_mapped else r.eng_id) for r in out)
