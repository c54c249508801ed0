"""A layered build over one folder of extracts.

``LayeredBuild`` runs the stages in order and stores each result whole in its
layer (``clean``, ``features``, ``prediction``); every stage reads the stored
result of the stage before it.  Stages are built at most once per build object.
Small sides of joins (dictionary, station weather, key-year figures) are
broadcast only after a count of their stored table shows they fit.

Reports per entity key need none of the wide tables: they run over rows that have one key
each (``one_key_rows``, ``one_key_history``), and ``every_key`` repeats the result for the
other keys of the same entity.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheltercast.functions import as_of_instant, coverage_date, forecast_date
from sheltercast.operators.fill import join_daily_covariates
from sheltercast.operators.sets import repeated_ids
from sheltercast.plans import forecast as fc
from sheltercast.plans import monitoring as mon
from sheltercast.plans import occupancy as occ
from sheltercast.plans import predictions as pred
from sheltercast.plans import weather as wx
from sheltercast.sources import (
    Warehouse,
    extract_path,
    scan_occupancy_shards,
    scan_predictions,
    scan_weather_shards,
)
from sheltercast.sources.layers import broadcast_row_limit

STATION_SETTING = "sheltercast.station"
# Station id of the city's weather station in the daily-summary extracts.
CITY_STATION = "990417"

# Tables that a full build stores, in build order.
BUILD_TABLES = (
    ("clean", "clean_occupancy"),
    ("clean", "station_weather"),
    ("clean", "category_dictionary"),
    ("clean", "flag_cohort"),
    ("features", "integrate_weather"),
    ("features", "forecast_features"),
    ("prediction", "rank_predictions"),
)


class LayeredBuild:
    """Stages over the extracts found in ``folder``.

    Extracts are named ``occupancy_<year>``, ``weather_<year>`` and
    ``occupancy_predictions``.  ``years`` lists the yearly extracts; the last
    one is the open year whose coverage is measured against the build date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of=None,
        station: str | None = None,
        years: Sequence[int] = (2022, 2023),
        warehouse: Warehouse | None = None,
        threshold: float = 0.75,
    ):
        self.spark = spark
        self.folder = folder
        self.years = tuple(years)
        self.station = station or spark.conf.get(STATION_SETTING, None) or CITY_STATION
        self.warehouse = warehouse or Warehouse(spark)
        self.threshold = threshold
        self._as_of = as_of
        self._done: dict[str, DataFrame] = {}

    # -- inputs ---------------------------------------------------------------
    def occupancy_shards(self) -> list[DataFrame]:
        paths = [extract_path(self.folder, f"occupancy_{y}") for y in self.years]
        return scan_occupancy_shards(self.spark, paths)

    def weather_shards(self) -> list[DataFrame]:
        paths = [extract_path(self.folder, f"weather_{y}") for y in self.years]
        return scan_weather_shards(self.spark, paths)

    def prediction_log(self) -> DataFrame:
        return scan_predictions(self.spark, extract_path(self.folder, "occupancy_predictions"))

    @property
    def instant(self) -> dt.datetime:
        if "instant" not in self.__dict__:
            self.__dict__["instant"] = as_of_instant(self.spark, self._as_of)
        return self.__dict__["instant"]

    @property
    def coverage_day(self) -> dt.date:
        return coverage_date(self.instant)

    @property
    def forecast_day(self) -> dt.date:
        return forecast_date(self.instant)

    @property
    def coverage_years(self) -> dict:
        return {"closed_years": self.years[:-1], "open_year": self.years[-1]}

    def fits_broadcast(self, stored: DataFrame) -> bool:
        return stored.count() <= broadcast_row_limit(self.spark)

    def _once(self, name: str, make) -> DataFrame:
        if name not in self._done:
            self._done[name] = make()
        return self._done[name]

    # -- clean layer ----------------------------------------------------------
    def repeated_ids(self) -> DataFrame | None:
        """Record ids that an extract holds more than once; None where they are too many to broadcast."""
        ids = self._once(
            "repeated_ids",
            lambda: self.warehouse.replace(repeated_ids(self.occupancy_shards(), "x_id"), "clean", "repeated_ids"),
        )
        return ids if self.fits_broadcast(ids) else None

    def clean(self) -> DataFrame:
        return self._once(
            "clean",
            lambda: self.warehouse.replace(
                occ.clean_occupancy(self.occupancy_shards(), self.repeated_ids()), "clean", "clean_occupancy"
            ),
        )

    def records(self) -> DataFrame:
        """Rows of the clean table, exact repeats included, for reports of few columns that repeats do not change.

        Where the table is not stored yet, only those columns of the extracts are read.
        """
        return self._done["clean"] if "clean" in self._done else occ.records(self.occupancy_shards())

    def clean_rows(self) -> DataFrame:
        """Rows of the clean table without storing them."""
        return self._done["clean"] if "clean" in self._done else occ.clean_occupancy(self.occupancy_shards(), self.repeated_ids())

    def weather_views(self) -> list[DataFrame]:
        def make():
            views = []
            for y, shard in zip(self.years, self.weather_shards()):
                views.append(self.warehouse.publish_view(wx.weather_view(shard), f"weather_view_{y}"))
            return views

        if "views" not in self.__dict__:
            self.__dict__["views"] = make()
        return self.__dict__["views"]

    def station_weather(self) -> DataFrame:
        return self._once(
            "station_weather",
            lambda: self.warehouse.replace(
                wx.station_weather(self.weather_views(), self.station),
                "clean",
                "station_weather",
                sort_by="date",
            ),
        )

    def dictionary(self) -> DataFrame:
        return self._once(
            "dictionary",
            lambda: self.warehouse.replace(
                occ.category_dictionary(self.records()), "clean", "category_dictionary"
            ),
        )

    @staticmethod
    def _variant(scoped: bool, match_year: bool) -> str:
        return {
            (False, False): "",
            (True, False): "_scoped",
            (False, True): "_match_year",
            (True, True): "_corrected",
        }[(scoped, match_year)]

    def flagged(self, scoped: bool = False, match_year: bool = False) -> DataFrame:
        suffix = self._variant(scoped, match_year)
        return self._once(
            "flagged" + suffix,
            lambda: self.warehouse.replace(self.wide_flagged_rows(scoped, match_year), "clean", "flag_cohort" + suffix),
        )

    def wide_flagged_rows(self, scoped: bool = False, match_year: bool = False) -> DataFrame:
        """The rows of ``flagged`` without storing them, for tables that need all columns or keys."""
        def make():
            one = occ.one_row_by_entity(self.records(), by_year=match_year)
            return self.warehouse.replace(occ.entity_flags(self.flagged_rows(scoped, match_year, one)), "clean", name)

        name = "entity_flags" + self._variant(scoped, match_year)
        flags = self._once(name, make)
        # these rows are several times as wide as those of other small tables
        small = 4 * flags.count() <= broadcast_row_limit(self.spark)
        if scoped and not small:
            return self.flagged_rows(scoped, match_year)  # shuffles nothing, as no row has several keys
        return occ.flag_by_entity(self.clean_rows(), flags, match_year, broadcast=small)

    def flagged_rows(self, scoped: bool = False, match_year: bool = False, rows: DataFrame | None = None) -> DataFrame:
        """The flagged rows of the clean table, or of those ``rows`` of it, for reports that read few columns once."""
        dictionary = self.dictionary()
        return occ.flag_cohort(
            self.clean_rows() if rows is None else rows,
            dictionary,
            self.coverage_day,
            scoped=scoped,
            match_year=match_year,
            threshold=self.threshold,
            broadcast_dictionary=self.fits_broadcast(dictionary),
            store_coverage=lambda _: self.key_year_coverage(scoped),
            broadcast_limit=self.fits_broadcast,
            **self.coverage_years,
        )

    def encoded(self, scoped: bool = False) -> DataFrame:
        """``records`` with their category ids and entity keys."""
        return self._encode(self.records(), scoped)

    def _encode(self, rows: DataFrame, scoped: bool) -> DataFrame:
        dictionary = self.dictionary()
        return occ.encode_entities(rows, dictionary, scoped=scoped, broadcast=self.fits_broadcast(dictionary))

    def key_year_coverage(self, scoped: bool = False) -> DataFrame:
        """Coverage figures on their own; flagging reads them, they do not need its rows."""
        name = "key_year_coverage" + ("_scoped" if scoped else "")

        def make():
            if not scoped:
                return self.warehouse.replace(self.every_key(self.key_year_coverage(scoped=True).drop("first_date", "last_date")), "clean", name)
            coverage = occ.key_year_coverage(
                self.encoded(scoped), self.coverage_day, self.threshold, **self.coverage_years
            )
            return self.warehouse.replace(coverage, "clean", name)

        return self._once(name, make)

    # -- one key for each entity ----------------------------------------------
    def entity_keys(self) -> DataFrame:
        def make():
            dictionary = self.dictionary()
            keys = occ.entity_keys(self.records(), dictionary, broadcast=self.fits_broadcast(dictionary))
            return self.warehouse.replace(keys, "clean", "entity_keys")

        return self._once("entity_keys", make)

    def every_key(self, report: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """``report`` on rows with one key for each entity, repeated for all keys (of those in ``among``)."""
        keys = self.entity_keys()
        small = self.fits_broadcast(keys)
        if among is not None:
            keys = keys.join(among.select("pkey").distinct(), "pkey", "left_semi")
        keys = keys.select("one_key", *[c for c in report.columns if c in keys.columns])
        kept = report.select(F.col("pkey").alias("one_key"), *[c for c in report.columns if c not in keys.columns])
        return kept.join(F.broadcast(keys) if small else keys, "one_key").select(*report.columns)

    def one_key_rows(self, rows: DataFrame) -> DataFrame:
        """Those ``rows`` of the clean table, each under one key of its entity, flagged where the key is in the cohort in any year."""
        cohort = self.one_key_cohort()
        flags = cohort.select("pkey", F.lit(1).cast("long").alias("model_cohort_adj"))
        return self._encode(rows, scoped=True).join(F.broadcast(flags) if self.fits_broadcast(cohort) else flags, "pkey", "left")

    def one_key_cohort(self) -> DataFrame:
        """``cohort_keys`` with one key for each entity."""
        return self._once(
            "one_key_cohort",
            lambda: self.warehouse.replace(occ.cohort_keys(self.key_year_coverage(scoped=True)), "clean", "one_key_cohort"),
        )

    def one_key_nights(self) -> DataFrame:
        """Filled temperatures of every night that an entity reported, under one of its keys."""
        weather = self.station_weather()
        return wx.fill_key_date_weather(self.encoded(scoped=True), weather, broadcast=self.fits_broadcast(weather))

    def one_key_attributes(self) -> DataFrame:
        """``cohort_attributes`` under one key of each entity; neither readings nor repeats of a row change them."""
        return fc.cohort_attributes(self.one_key_rows(self.records()))

    def one_key_history(self) -> DataFrame:
        """Weather-integrated rows without their temperatures, each under one key of its entity only.

        A night with several readings repeats its rows, as it does beside the temperatures.
        """
        weather = self.station_weather()
        return join_daily_covariates(
            self.one_key_rows(self.clean_rows()), weather, "occupancy_date", "date", (), broadcast=self.fits_broadcast(weather)
        )

    # -- features layer -------------------------------------------------------
    def key_date_weather(self) -> DataFrame:
        return self._once(
            "key_date_weather",
            lambda: self.warehouse.replace(self.every_key(self.one_key_nights()), "features", "key_date_weather"),
        )

    def _integrate(self, flagged: DataFrame, filled: DataFrame) -> DataFrame:
        weather = self.station_weather()
        small_weather = self.fits_broadcast(weather)
        small_gaps = small_weather and self.fits_broadcast(wx.gap_fills(filled, weather))
        return wx.integrate_weather(
            flagged, filled, weather=weather, broadcast_weather=small_weather, broadcast_gaps=small_gaps
        )

    def integrated(self) -> DataFrame:
        return self._once(
            "integrated",
            lambda: self.warehouse.replace(
                self._integrate(
                    self.flagged() if "flagged" in self._done else self.wide_flagged_rows(), self.key_date_weather()
                ),
                "features",
                "integrate_weather",
            ),
        )

    def forecaster_history(self) -> DataFrame:
        """What the forecaster reads of the history, every entity once."""
        from sheltercast.plans.forecaster import HISTORY_COLUMNS

        def make():
            filled = self.warehouse.replace(self.one_key_nights(), "features", "one_key_weather")
            history = self._integrate(self.flagged_rows(scoped=True), filled).select(*HISTORY_COLUMNS)
            return self.warehouse.replace(history, "models", "forecaster_history")

        return self._once("forecaster_history", make)

    def forecast_features(self) -> DataFrame:
        def make():
            if "integrated" in self._done:
                features = fc.forecast_features(self.integrated(), self.forecast_day)
            else:
                features = self.every_key(
                    fc.forecast_features(self.one_key_history(), self.forecast_day, attributes=self.one_key_attributes())
                )
            return self.warehouse.replace(features, "features", "forecast_features")

        return self._once("forecast_features", make)

    # -- prediction layer -----------------------------------------------------
    def ranked(self) -> DataFrame:
        return self._once(
            "ranked",
            lambda: self.warehouse.replace(
                pred.rank_predictions(self.prediction_log()), "prediction", "rank_predictions"
            ),
        )

    def time_rejects(self) -> DataFrame:
        return self._once(
            "time_rejects",
            lambda: self.warehouse.replace(
                pred.unparsed_run_times(self.prediction_log()), "prediction", "run_time_rejects"
            ),
        )

    # -- checks ---------------------------------------------------------------
    def quarantine(self) -> DataFrame:
        def make():
            shards = [
                (f"occupancy_{y}", y, s) for y, s in zip(self.years, self.occupancy_shards())
            ]
            return self.warehouse.replace(
                mon.quarantine_rows(shards, self.repeated_ids()), "clean", "occupancy_quarantine"
            )

        return self._once("quarantine", make)

    # -- whole build ----------------------------------------------------------
    def build_all(self) -> DataFrame:
        """Run every stage in order and return the row count of each stored table."""
        self.weather_views()
        stages = {
            "clean_occupancy": self.clean,
            "station_weather": self.station_weather,
            "category_dictionary": self.dictionary,
            "flag_cohort": self.flagged,
            "integrate_weather": self.integrated,
            "forecast_features": self.forecast_features,
            "rank_predictions": self.ranked,
        }
        counts = None
        for _, name in BUILD_TABLES:
            stored = stages[name]()
            row = stored.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            counts = row if counts is None else counts.unionByName(row)
        return counts
