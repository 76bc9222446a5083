"""The corpus jobs over whole tables, against plain restatements of what they return."""

import pytest

from marquee.llm import jobs


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    return f"{data_dir}/sf0.001"


def kinds_of(spans):
    return [s.split(":")[0] for s in spans.split(",") if s]


def test_personal_data_is_counted_by_kind(spark, folder):
    rows = jobs.personal_data_spans(spark, folder).collect()
    assert rows
    for r in rows:
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds_of(r.spans).count(k) for k in ("email", "ip", "card", "phone")]
