"""Jobs whose result SQL can state, compared with that SQL run by DuckDB."""

import duckdb
import pytest

from feedvet.plans import reports
from tests.conftest import tables


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reading_lines AS SELECT * FROM '{folder}/reading_lines.parquet'")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (reports.feed_file_inventory, reports.FILE_INVENTORY_SQL),
    (reports.redelivered_files, reports.REDELIVERED_FILES_SQL),
])
def test_job_equals_reference_sql(spark, scale, job, sql):
    folder = tables(scale)
    got = sorted(tuple(r) for r in job(spark, folder).collect())
    assert got == _duck(folder, sql)
