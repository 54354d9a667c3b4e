"""Running a job from the command line."""

from __future__ import annotations

from tests.conftest import rows_of
from tidewater.cli import JOBS, main
from tidewater.plans import text


def test_every_job_is_listed():
    assert len(JOBS) == 41 and "word_count" in JOBS and "arrival_delay_profile" in JOBS


def test_writes_a_job_result(spark, odd, tmp_path):
    out = str(tmp_path / "counts")
    main(["word_count", odd, out, "--format", "parquet"])
    assert rows_of(spark.read.parquet(out)) == rows_of(text.word_count(spark, odd))
