import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from sheltercast.schemas import OCCUPANCY_SCHEMA, WEATHER_SCHEMA


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="sheltercast-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sheltercast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def occupancy_rows(spark, rows):
    """Occupancy extract rows from dicts; unspecified columns get plain defaults."""
    defaults = {
        "x_id": 1,
        "organization_id": 1,
        "organization_name": "Org",
        "shelter_id": 10,
        "shelter_group": "Group",
        "location_id": 100,
        "location_name": "Site",
        "location_address": "1 Main St",
        "location_postal_code": "A1A 1A1",
        "location_city": "City",
        "location_province": "ON",
        "program_id": 1000,
        "program_name": "Program",
        "sector": "Men",
        "program_model": "Emergency",
        "overnight_service_type": "Shelter",
        "program_area": "Base Shelter System",
        "service_user_count": 5,
        "capacity_type": "Bed Based Capacity",
        "capacity_actual_bed": 10,
        "capacity_funding_bed": 12,
        "occupied_beds": 5,
        "unoccupied_beds": 5,
        "unavailable_beds": 0,
        "occupancy_rate_beds": 50.0,
    }
    names = OCCUPANCY_SCHEMA.fieldNames()
    data = [tuple({**defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, OCCUPANCY_SCHEMA)


def weather_rows(spark, rows):
    """Weather extract rows from dicts; unspecified columns are null."""
    defaults = {"stn": "990417", "wban": "99999"}
    names = WEATHER_SCHEMA.fieldNames()
    data = []
    for r in rows:
        full = {**defaults, **r}
        d = full["date"]
        full.setdefault("year", f"{d.year}")
        full.setdefault("mo", f"{d.month:02d}")
        full.setdefault("da", f"{d.day:02d}")
        data.append(tuple(full.get(n) for n in names))
    return spark.createDataFrame(data, WEATHER_SCHEMA)
