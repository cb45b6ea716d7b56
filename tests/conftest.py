from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyhouse.session import SERIAL_ROWS, SLICE_ROWS, build_session
from tallyhouse.sources.files import Location
from tests import awkward
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # File creation accounts for much of the runtime on tiny tables, so skip the checksum files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_tasks(configure):
    """Lower the row thresholds so that a few hundred rows exercise the large-table code paths."""
    configure({SLICE_ROWS: 20, SERIAL_ROWS: 150})


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward"])
def input_dir(request):
    """Run a test on the generated tables, then on small edge-case tables whose groups are split into many slices."""
    if request.param == "generated":
        return data_dir("sf0.01")
    request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_release(monkeypatch):
    """Return a context manager that fails the job after it writes a given release's files but before it publishes."""

    @contextmanager
    def inject_failure(release_number: int):
        original_create = Location.create

        def failing_create(file: Location, text: str) -> None:
            if file.absolute().endswith(f"{release_number:08d}.json"):
                raise OSError("stopped for the test")
            original_create(file, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Location, "create", failing_create)
            yield

    return inject_failure
