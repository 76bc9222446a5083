"""Each job with a written statement returns exactly that statement's rows at sf0.01."""

import pytest

from marquee.plans import jobs
from marquee.plans.statements import STATEMENTS
from tests.statement_compare import as_multiset, duck_rows


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_dir, name):
    source = f"{data_dir}/sf0.01"
    df = getattr(jobs, name)(spark, source)
    cols, expected = duck_rows(source, STATEMENTS[name])
    assert cols == df.columns
    got = as_multiset(df.collect())
    want = as_multiset(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
