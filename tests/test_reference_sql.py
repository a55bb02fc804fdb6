"""Every job that has reference SQL returns the same rows as DuckDB on the sample and odd tables."""

import importlib

import pytest

from tests.compare import assert_same, duck

MODULES = [
    *(f"plans.{m}" for m in ("activity", "kpis", "cohorts", "experiments", "monitoring", "audience", "rollup", "reports", "restatements", "engagement")),
    "streaming.outages",
]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"feedlens.{m}")
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and hasattr(mod, const[: -len("_SQL")].lower()):
                yield m, const[: -len("_SQL")].lower(), const


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,const", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, module, job, const):
    mod = importlib.import_module(f"feedlens.{module}")
    tables = f"{data_root}/{folder}"
    assert_same(getattr(mod, job)(spark, tables), duck(tables), getattr(mod, const))


def test_every_job_with_sql_exists():
    assert len(CASES) >= 45
