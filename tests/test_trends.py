"""What explains occupancy, and when its level changes."""

import datetime as dt
import random

import numpy as np

from sheltercast import jobs
from sheltercast.plans import programs as prog

FIRST = dt.date(2022, 1, 1)
DAILY = "occupancy_date date, sector string, capacity_actual long, occupied long, occupancy_pct double"
READINGS = "date date, temp_min double, temp_max double, temp_avg double"


def test_planted_shifts_are_found_on_their_night(spark):
    r = random.Random(8)
    night = lambda k: FIRST + dt.timedelta(k)
    rows = [(1, night(k), 40 + r.randint(-2, 2) + (25 if 100 <= k < 220 else 0)) for k in range(300)]
    rows += [(p, night(k), 40 + r.randint(-9, 9)) for p in range(10, 40) for k in range(300)]  # noise only
    rows += [(2, night(k), 5 if k < 50 else 6) for k in range(100)]  # no noise at all
    rows += [(3, night(k), 5 if k < 90 else 50) for k in range(100)]  # too short to tell
    rows += [(4, night(k), 7) for k in range(100)] + [(5, night(k), None) for k in range(100)]
    shifts = prog.occupancy_level_shifts(spark.createDataFrame(rows, "program_id long, occupancy_date date, occupied long"))
    found = {(s.program_id, s.shift_date): round(s.change) for s in shifts.collect()}
    assert found == {(1, night(100)): 25, (1, night(220)): -25, (2, night(50)): 1}


def test_jobs_read_the_extracts(spark, data_dir):
    with jobs.shared_build(spark, f"{data_dir}/odd"):
        assert jobs.occupancy_factors(spark, f"{data_dir}/odd").columns[:3] == ["sector", "pairs", "intercept"]
        assert jobs.occupancy_factors(spark, f"{data_dir}/odd").count() > 0
        assert jobs.occupancy_level_shifts(spark, f"{data_dir}/odd").where("abs(change) = 0").count() == 0
