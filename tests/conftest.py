"""Fixtures for Spark sessions, test datasets, and a thread pool that runs jobs ahead of their tests."""

from __future__ import annotations

import inspect
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    Outcome,
    install_plan_recorder,
    recorded_plans,
    write_data_folder,
)
from tieout import build_session
from tieout.session import GROUP_ROWS_KEY, SOLVER_ROWS_KEY, STATE_ROWS_KEY

# Thresholds low enough for a few rows to trigger the hot-key code paths.
LOW_LIMITS = {GROUP_ROWS_KEY: "6", SOLVER_ROWS_KEY: "12", STATE_ROWS_KEY: "0"}

# The edge-case rows span a daylight-saving transition in this time zone, which must not affect results.
DATASET_CONFIGS = {
    "odd": {"spark.sql.session.timeZone": "America/New_York"},
    "hot": LOW_LIMITS,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    configs = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", configs)
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        install_plan_recorder(patch)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def hot_spark(spark):
    return _create_session(spark, LOW_LIMITS)


@pytest.fixture(scope="session")
def data(tmp_path_factory) -> dict[str, str]:
    root = os.environ["TEST_DATA_DIR"]
    edge_case_dir = write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )
    empty_dir = write_data_folder(tmp_path_factory.mktemp("empty"))
    return {
        "small": f"{root}/sf0.001",
        "medium": f"{root}/sf0.01",
        "odd": edge_case_dir,
        "hot": edge_case_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="session", autouse=True)
def running_jobs(request):
    """Run the selected jobs concurrently, since query planning dominates their runtime on small data."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    cases = dict.fromkeys(
        spec.params["outcome"]
        for spec in callspecs
        if spec and "outcome" in spec.params
    )
    if not cases:
        yield {}
        return
    spark = request.getfixturevalue("spark")
    data = request.getfixturevalue("data")
    output_root = request.getfixturevalue("tmp_path_factory").mktemp("outputs")

    def run_job(job, dataset: str) -> Outcome:
        run_name = f"run_{uuid.uuid4().hex}"
        output_options = {
            "output_dir": str(output_root / run_name),
            "database": run_name,
        }
        job_kwargs = {
            key: value
            for key, value in output_options.items()
            if key in inspect.signature(job).parameters
        }
        session = _create_session(spark, DATASET_CONFIGS.get(dataset, {}))
        with recorded_plans(session) if dataset == "odd" else nullcontext([]) as plans:
            result_df = job(session, data[dataset], **job_kwargs)
            return Outcome(
                job,
                dataset,
                data[dataset],
                output_options["output_dir"],
                result_df,
                result_df.toArrow(),
                plans,
            )

    pool = ThreadPoolExecutor(max(2, (os.cpu_count() or 2) * 3 // 4))
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, running_jobs) -> Outcome:
    return running_jobs[request.param].result()


def _create_session(spark, configs):
    session = spark.newSession()
    for key, value in configs.items():
        session.conf.set(key, value)
    return session
