"""Jobs compared with their plain-SQL statements, run in DuckDB over the same tables."""

import pytest

from logtide.plans import jobs, plain_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import table_dir

FOLDERS = ("odd",)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", plain_sql.names())
def test_job_matches_plain_sql(spark, name, folder):
    path = table_dir(folder)
    got_cols, got = spark_rows(getattr(jobs, name)(spark, path))
    want_cols, want = duck_rows(path, plain_sql.load(name))
    assert_same_rows(got_cols, got, want_cols, want)
