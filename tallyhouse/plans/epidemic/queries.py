"""The epidemic reports, run on a folder that contains the ``epidemic_days`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.epidemic import reports
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.metastore import publish_view, create_temp_snapshot
from tallyhouse.sources.workspace import materialize


def epidemic_country_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed daily figures for all countries, sorted by country and date."""
    return reports.countries(_read_deaths(spark, data_dir)).orderBy(*reports.JOIN_KEYS)


def epidemic_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case fatality percentage by day for countries with 'states' in their name."""
    return reports.case_fatality(_read_deaths(spark, data_dir))


def epidemic_infection_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative cases by day as a percentage of each location's population."""
    return reports.infection_share(_read_deaths(spark, data_dir))


def epidemic_peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's highest case count and infection rate."""
    return reports.peak_infection(_read_deaths(spark, data_dir))


def epidemic_peak_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest cumulative death count per country and per continent."""
    return reports.peak_deaths(_read_deaths(spark, data_dir))


def epidemic_global_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worldwide cases, deaths and the case fatality percentage."""
    return reports.global_fatality(_read_deaths(spark, data_dir))


def epidemic_vaccination_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a temp snapshot of running vaccination totals for all locations, including regions."""
    running_totals = reports.rolling_vaccinations(
        _matched(spark, data_dir), regions=True
    )
    return create_temp_snapshot(running_totals, "epidemic_vaccination_snapshot")


def epidemic_rolling_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of running vaccinations per country, and refresh the all-location snapshot."""
    joined = materialize(_matched(spark, data_dir))
    publish_view(
        reports.rolling_vaccinations(joined, True), "epidemic_vaccination_snapshot"
    )
    return publish_view(
        reports.rolling_vaccinations(joined), "epidemic_rolling_vaccinations"
    )


def _read_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.deaths_sheet(read_table(spark, data_dir, "epidemic_days"))


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    vaccinations = reports.vaccinations_sheet(
        read_table(spark, data_dir, "epidemic_days")
    )
    return reports.matched_days(_read_deaths(spark, data_dir), vaccinations)
