import pytest

from starmart.session import start_session
from starmart.sources import Extract, Warehouse
from tests.awkward import write_extract


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "16",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def awkward(spark, awkward_folder):
    return Extract(spark, awkward_folder)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def configure(spark):
    """Override session settings and restore them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so that small shuffles keep many partitions, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
