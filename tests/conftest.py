"""Shared fixtures: the Spark session and the datasets used to compare query results."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import SparkSession

from tests.support.messy import generate_messy_tables
from tests.support.tables import Dataset, write_tables
from tillroll import clock
from tillroll.session import configure
from tillroll.sources.editions import Edition


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="compare on this folder instead of the usual datasets",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables", None) or [
            "messy",
            "sample",
            "empty",
        ]
        metafunc.parametrize("dataset", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        # The tables are tiny, so fast JIT compilation matters more than fully optimized code.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(
            "spark.local.dir",
            os.environ.get("SPARK_LOCAL_DIRS") or str(tmp_path_factory.mktemp("local")),
        )
        # Use a half-hour offset with daylight saving to check that results do not depend on the time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(autouse=True)
def sample_time():
    """Pin report time to the day after the sample warehouse data ends, and refresh time to the day after its exports end."""
    clock.pin(report=datetime(2024, 11, 21, 6), refresh=datetime(2024, 12, 5))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def shuffled_by(spark, settings):
    """Provide a function that runs a job with auto-broadcast disabled and returns its rows and shuffle bytes."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"})

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in spark.conf.get("spark.local.dir").split(","):
            for path in Path(local_dir).glob("blockmgr-*/*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    def run_job(job, *args) -> tuple[list, int]:
        """Poll shuffle files while the job runs, since Spark can delete those of completed stages at any time."""
        existing, seen = get_shuffle_file_sizes(), {}
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(lambda: job(spark, *args).collect())
            while wait([future], timeout=0.2).not_done:
                seen |= get_shuffle_file_sizes()
        return future.result(), sum(
            size
            for path, size in (seen | get_shuffle_file_sizes()).items()
            if path not in existing
        )

    return run_job


@pytest.fixture
def wordy_warehouse(source):
    """Write 500 two-item receipts, half of them old, and return the directory and total description size in bytes.

    Every fiftieth receipt has a duplicate item row. The item descriptions are long, synthetic random strings.
    """
    rng = Random(0)
    receipts = [
        {
            "receipt_id": f"r{n}",
            "scan_date_id": 20240601 if n % 2 else 20230601,
            "total_spent": Decimal(2),
        }
        for n in range(500)
    ]
    base_item = {"final_price": Decimal(1), "quantity_purchased": 1}
    items = [
        base_item
        | {"receipt_id": f"r{n // 2}", "description": rng.randbytes(2000).hex()}
        for n in range(1000)
    ]
    items += items[::100]
    return source(fact_receipt=receipts, fact_receipt_item=items), sum(
        len(item["description"]) for item in items
    )


@pytest.fixture(scope="session")
def sample():
    return Dataset(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return Dataset(f"{os.environ['TEST_DATA_DIR']}/sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return Dataset(
        write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Dataset(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def dataset(request):
    return (
        Dataset(request.param)
        if os.sep in request.param
        else request.getfixturevalue(request.param)
    )


@pytest.fixture
def source(tmp_path_factory):
    """Write tables from lists of partial rows and return their directory. Unspecified tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stop_at():
    """Provide a context manager that injects a job failure right after the given table is written."""

    @contextmanager
    def fail_after_write(table):
        original_read = Edition.read

        def read_or_fail(edition, name):
            if name.partition(".")[0] == table:
                raise RuntimeError("stopped for the test")
            return original_read(edition, name)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Edition, "read", read_or_fail)
            yield

    return fail_after_write
