"""Compare each job that has a reference SQL query with that query, including column types."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orderloom import crosscheck
from orderloom.jobs import all_jobs
from tests.support import assert_matches_sql, large_data_paths

JOBS_WITH_SQL = [name for name in all_jobs() if crosscheck.has_query(name)]
JOBS_WITHOUT_SQL = [name for name in all_jobs() if name not in JOBS_WITH_SQL]


def submit_comparisons(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Submit a comparison for each selected test in the class and yield the futures by job.

    Small jobs spend most of their time waiting, so they run concurrently.
    """

    def compare(job: str) -> None:
        assert_matches_sql(all_jobs()[job](spark, data_dir), job, data_dir)

    tests = (test for test in request.session.items if test.cls is request.cls)
    jobs = [test.callspec.params["job"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


class SqlComparisonBase:
    @pytest.mark.parametrize("job", JOBS_WITH_SQL)
    def test_job_matches_sql(self, compared, job):
        compared[job].result()


class TestSampleTables(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def compared(cls, request, spark, sample_dir):
        yield from submit_comparisons(request, spark, sample_dir)


class TestAwkwardTablesAsIfLarge(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def compared(cls, request, spark, awkward_dir):
        with large_data_paths(spark):
            yield from submit_comparisons(request, spark, awkward_dir)


class TestEmptyTables(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def compared(cls, request, spark, empty_dir):
        yield from submit_comparisons(request, spark, empty_dir)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_accept_empty_tables(spark, empty_dir, job):
    expects_message_row = job == "load_and_report"
    assert all_jobs()[job](spark, empty_dir).count() == expects_message_row
