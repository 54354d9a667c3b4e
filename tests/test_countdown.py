"""The countdown loop and its rounds."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tidewater.operators.iterate import RoundLimitExceeded
from tidewater.plans import countdown


def test_zero_to_thousand(spark):
    starts = spark.range(0, 1001).selectExpr("id AS start_id", "id AS value")
    done = countdown.count_down(starts, max_rounds=1000).collect()
    assert sorted(r.final_value for r in done) == [-1] + [0] * 1000
    assert sum(r.steps for r in done) == 500_501
    assert max(r.steps for r in done) == 1000
    rounds = countdown.rounds_of(countdown.count_down(starts, max_rounds=1000)).collect()
    assert sum(r.rows_out for r in rounds) == 1001
    first = [r for r in rounds if r.round == 1][0]
    assert (first.rows_in, first.rows_out, first.rows_fed_back) == (1001, 2, 999)


def test_round_limit_fails_instead_of_returning_rows(spark):
    starts = spark.createDataFrame([(1, 5), (2, 300)], "start_id long, value long")
    with pytest.raises(RoundLimitExceeded):
        countdown.count_down(starts, max_rounds=299).collect()
    assert countdown.count_down(starts, max_rounds=300).count() == 2


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(countdown.iterate_until, countdown.COUNTDOWN_SQL), (countdown.countdown_rounds, countdown.COUNTDOWN_ROUNDS_SQL)]
)
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)
