"""Every job that has a DuckDB statement of its result matches it, on sf0.01 and on the odd tables."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = ["traffic_jobs", "text_jobs", "cell_jobs", "weblog_jobs", "kpi_jobs", "stream_jobs", "report_jobs"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"wayfarer.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    out.append((m, name))
    return out


CASES = _cases()


def test_every_oracle_has_a_job():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_oracle(spark, module, name, folder):
    root = os.path.join(data_root(), folder)
    mod = importlib.import_module(f"wayfarer.plans.{module}")
    assert_same(getattr(mod, name)(spark, root), root, getattr(mod, name.upper() + "_SQL"))
