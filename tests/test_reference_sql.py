"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from ledgerline.plans import contracts, contracts_sql, landing_tables, landing_tables_sql
from tests.compare import diff

_SKIP = {"REPORT_STAGES_SQL", "FILE_LINES_SQL"}


def _cases():
    out = []
    for jobs, sqls in ((contracts, contracts_sql), (landing_tables, landing_tables_sql)):
        for attr in sorted(dir(sqls)):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr not in _SKIP:
                name = attr[: -len("_SQL")].lower()
                out.append(pytest.param(getattr(jobs, name), getattr(sqls, attr), id=name))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    problems = diff(job(spark, tables_dir), tables_dir, sql)
    assert not problems, "\n".join(problems)
