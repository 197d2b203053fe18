"""Fatality, infection and vaccination rates.

The deaths sheet also contains regional aggregates. These rows have a null continent, and the
country-level reports filter them out to avoid double counting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import parse_integer, percentage
from tallyhouse.operators.lookups import Lookup, hot_key_condition, join_many_to_many
from tallyhouse.operators.sizing import aggregate_by_key, estimate_num_partitions

JOIN_KEYS = ["location_name", "report_date"]


def deaths_sheet(df: DataFrame) -> DataFrame:
    """Select the rows of the deaths sheet. Non-integer counts become null."""
    counts = (
        parse_integer(col(name)).alias(name) for name in ("total_deaths", "new_deaths")
    )
    return df.filter(col("sheet") == "deaths").select(
        "continent", *JOIN_KEYS, "population", "total_cases", "new_cases", *counts
    )


def vaccinations_sheet(df: DataFrame) -> DataFrame:
    """Select the rows of the vaccinations sheet. Non-integer counts become null."""
    new_vaccinations = parse_integer(col("new_vaccinations")).alias("new_vaccinations")
    return df.filter(col("sheet") == "vaccinations").select(
        *JOIN_KEYS, new_vaccinations
    )


def countries(deaths: DataFrame) -> DataFrame:
    """Filter to country-level rows, excluding regional aggregates."""
    return deaths.filter(col("continent").isNotNull())


def case_fatality(deaths: DataFrame, pattern: str = "%states%") -> DataFrame:
    """Return the case fatality percentage by day for countries matching ``pattern`` (ILIKE)."""
    matching = countries(deaths).filter(col("location_name").ilike(pattern))
    fatality_pct = percentage("total_deaths", "total_cases").alias("death_percentage")
    return matching.select(*JOIN_KEYS, "total_cases", "total_deaths", fatality_pct)


def infection_share(deaths: DataFrame) -> DataFrame:
    """Return cumulative cases by day as a percentage of the population."""
    infected_pct = percentage("total_cases", "population").alias("percent_infected")
    return deaths.select(*JOIN_KEYS, "population", "total_cases", infected_pct)


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Return the highest case count and infection rate per location and reported population."""
    return deaths.groupBy("location_name", "population").agg(
        F.max("total_cases").alias("highest_cases"),
        F.max(percentage("total_cases", "population")).alias("percent_infected"),
    )


def peak_deaths(deaths: DataFrame) -> DataFrame:
    """Return peak cumulative deaths per country, and the highest country peak per continent."""
    peaks = (
        countries(deaths)
        .groupBy(col("location_name").alias("location"), "continent")
        .agg(F.max("total_deaths").alias("deaths"))
    )
    areas = peaks.unpivot(
        "deaths", ["location", "continent"], "area_level", "area_name"
    )
    return areas.groupBy("area_level", "area_name").agg(
        F.max("deaths").alias("total_death_count")
    )


def global_fatality(deaths: DataFrame) -> DataFrame:
    """Return one row with cases, deaths and the case fatality percentage across all countries."""
    totals = countries(deaths).agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum("new_deaths").alias("total_deaths"),
    )
    return totals.withColumn(
        "death_percentage", percentage("total_deaths", "total_cases")
    )


def matched_days(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join the two sheets on location and date, and add two running vaccination totals.

    ``rolling_all`` sums over all joined rows, ``rolling_countries`` over those with a continent.
    Both sheets are pre-aggregated to one row per location and day, so a window partition is bounded
    by the number of dates, however many input rows a location has.
    """
    death_rows = deaths.select("continent", *JOIN_KEYS, "population")
    row_flags = death_rows.selectExpr(
        *JOIN_KEYS, "1 AS all", "nvl2(continent, 1, NULL) AS countries"
    )
    doses = vaccinations.select(*JOIN_KEYS, col("new_vaccinations").alias("given"))
    combined = row_flags.unionByName(doses, allowMissingColumns=True).dropna(
        subset=JOIN_KEYS
    )
    num_partitions = estimate_num_partitions(death_rows, vaccinations)
    partition_keys = ["location_name"]
    aggregations = dict.fromkeys(["all", "countries", "given"], F.sum)
    daily = aggregate_by_key(
        combined,
        JOIN_KEYS,
        aggregations,
        num_partitions,
        hot_key_condition(combined, partition_keys, num_partitions),
        partition_keys,
    )
    running_window = Window.partitionBy("location_name").orderBy("report_date")
    # Multiply by the row count for join fan-out: each deaths row joins all the day's vaccinations.
    running_totals = (
        F.sum(col(count_col) * col("given"))
        .over(running_window)
        .alias(f"rolling_{count_col}")
        for count_col in ("all", "countries")
    )
    return join_many_to_many(
        death_rows,
        vaccinations,
        Lookup(
            daily.select(*JOIN_KEYS, *running_totals), JOIN_KEYS, tasks=num_partitions
        ),
    )


def rolling_vaccinations(joined: DataFrame, regions: bool = False) -> DataFrame:
    """Return running vaccinations and their population percentage from ``matched_days`` output."""
    df, total_col = (
        (joined, "rolling_all") if regions else (countries(joined), "rolling_countries")
    )
    return df.select(
        "continent",
        *JOIN_KEYS,
        "population",
        "new_vaccinations",
        col(total_col).alias("rolling_vaccinations"),
        percentage(total_col, "population").alias("percent_vaccinated"),
    )
