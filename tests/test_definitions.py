"""Tests that job results match their SQL definitions across datasets and session configs."""

from __future__ import annotations

import pytest

from tallyhouse.definitions import get_definition, is_defined
from tallyhouse.jobs.refresh import full_refresh
from tallyhouse.registry import JOB_GROUPS, JOBS
from tests.background import get_selected_cases, started

GENERATED_COLUMNS = {"append_products": ("rowguid", "ModifiedDate")}
SETTINGS = {
    "sample": {},
    "awkward": {"spark.sql.session.timeZone": "Pacific/Kiritimati"},
    "empty": {},
    "lopsided": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "lake": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Santiago",
    },
}
LAKE_READERS = [
    job.__name__ for group in ("audits", "reports") for job in JOB_GROUPS[group]
] + ["sales_report_extract", "fact_line_charges", "customer_duplicate_groups"]
CASES = [
    *(
        (job, dataset)
        for dataset in ("sample", "awkward", "empty", "lopsided")
        for job in JOBS
    ),
    *((job, "lake") for job in LAKE_READERS),
]


@pytest.fixture(scope="module")
def extracts(sample, awkward, empty, lopsided):
    return dict(
        sample=sample, awkward=awkward, empty=empty, lopsided=lopsided, lake=awkward
    )


@pytest.fixture(scope="module")
def results(request, spark, extracts, tmp_path_factory):
    lake_root = str(tmp_path_factory.mktemp("refreshed"))
    full_refresh(spark.newSession(), extracts["lake"], lake_root)

    def run_job(job: str, dataset: str):
        session = spark.newSession()
        for key, value in SETTINGS[dataset].items():
            session.conf.set(key, value)
        result_df = JOBS[job](
            session, lake_root if dataset == "lake" else extracts[dataset]
        )
        return result_df.drop(*GENERATED_COLUMNS.get(job, ())).toArrow()

    with started(run_job, get_selected_cases(request, "job", "tables")) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if not is_defined(job)])
def test_job_without_sql_definition_runs_on_empty_tables(results, job, tables):
    result = results(job, tables)
    if job == "column_profile":
        assert set(result["row_count"].to_pylist()) == {0}
        assert set(result["approx_distinct"].to_pylist()) == {0}
    elif job == "configured_refresh":
        assert (
            result["row_count"].to_pylist() == [0] * 34
            and result["net_total"].null_count == 34
        )
    elif job == "erase_dormant_customers":
        assert result["rows_after"].to_pylist() == [0] * 8
    else:
        assert result.num_rows == 0


def test_unknown_definition_raises():
    with pytest.raises(KeyError):
        get_definition("no_such_result")
