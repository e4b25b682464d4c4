"""Every job that has an SQL statement of its result must match it exactly.

Runs on the small scale tables and on the odd copy, which carries nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from textlab.plans.oracles import ORACLES

PLAN_MODULES = ["posts", "titles", "features", "evaluation", "votes", "exports", "similarity"]


def job(name: str):
    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"textlab.plans.{m}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, dataset, name):
    if not os.path.isdir(data_dir(dataset)):
        pytest.skip(f"no {dataset} tables")
    df = job(name)(spark, data_dir(dataset))
    got = df.collect()
    expected = duck(dataset).execute(ORACLES[name]).fetchall()
    assert_same_rows(got, expected, f"{name}@{dataset}")
    sql_cols = [d[0] for d in duck(dataset).execute(ORACLES[name]).description]
    assert df.columns == sql_cols, f"{name}: columns {df.columns} vs {sql_cols}"
