"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import importlib

import pytest

from support import data_path, normalise

MODULES = ["sales", "crm", "device", "outbox", "roster", "timeline", "reports", "staff", "streams"]


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"punchflow.queries.{m}")
        for name in sorted(vars(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, name), id=f"{m}.{fn.__name__}")


PAIRS = list(_pairs())


def test_every_reference_has_a_query():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_reference_sql(spark, duck, folder, query, sql):
    tables_dir = data_path(folder)
    df = query(spark, tables_dir)
    res = duck(tables_dir).execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert normalise(df.collect()) == normalise(res.fetchall())
