"""Each query with reference SQL must return the same rows as DuckDB running that SQL
over the same tables (views named like the tables)."""

from pathlib import Path

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.plans import jobs
from tillroll.streaming import activity, hourly, upsert

SQL_DIR = Path(jobs.__file__).parent / "sql"
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
STREAMING = {
    "streaming_household_activity": activity.streaming_household_activity,
    "streaming_hourly_traffic": hourly.streaming_hourly_traffic,
    "household_features_upsert": upsert.household_features_upsert,
}


def job(name):
    return STREAMING.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, name, tables):
    root = data_dir(tables)
    got = job(name)(spark, root)
    expected = duck((SQL_DIR / f"{name}.sql").read_text(), root)
    assert_same_rows(got, expected, tol=1e-7)
