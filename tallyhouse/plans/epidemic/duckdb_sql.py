"""The epidemic reports in plain DuckDB SQL. The tests compare both forms."""

_SHEETS = r"""
typed AS (
    SELECT * EXCLUDE (total_deaths, new_deaths, new_vaccinations),
           try_cast(regexp_extract(COLUMNS('_deaths|_vaccinations'), '^ *[+-]?\d+ *$') AS BIGINT)
    FROM epidemic_days),
deaths AS (SELECT * EXCLUDE (new_vaccinations) FROM typed WHERE sheet = 'deaths'),
countries AS (FROM deaths WHERE continent IS NOT NULL)"""

EPIDEMIC_COUNTRY_DAYS = f"""
WITH {_SHEETS} SELECT continent, * EXCLUDE (continent, sheet) FROM countries"""

EPIDEMIC_CASE_FATALITY = f"""
WITH {_SHEETS}
SELECT location_name, report_date, total_cases, total_deaths,
       total_deaths / nullif(total_cases, 0) * 100 AS death_percentage
FROM countries WHERE contains(lower(location_name), 'states')"""

EPIDEMIC_INFECTION_SHARE = f"""
WITH {_SHEETS}
SELECT location_name, report_date, population, total_cases,
       total_cases / nullif(population, 0) * 100 AS percent_infected
FROM deaths"""

EPIDEMIC_PEAK_INFECTION = f"""
SELECT location_name, population, max(total_cases) AS highest_cases,
       max(percent_infected) AS percent_infected
FROM ({EPIDEMIC_INFECTION_SHARE}) GROUP BY ALL"""

EPIDEMIC_PEAK_DEATHS = f"""
WITH {_SHEETS}
SELECT 'location' AS area_level, location_name AS area_name, max(total_deaths) AS total_death_count
FROM countries GROUP BY ALL
UNION ALL SELECT 'continent', continent, max(total_deaths) FROM countries GROUP BY ALL"""

EPIDEMIC_GLOBAL_FATALITY = f"""
WITH {_SHEETS}
SELECT sum(new_cases) AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       sum(new_deaths) / nullif(sum(new_cases), 0) * 100 AS death_percentage
FROM countries"""

EPIDEMIC_VACCINATION_SNAPSHOT = f"""
WITH {_SHEETS}
SELECT d.continent, location_name, report_date, d.population, new_vaccinations,
       (sum(new_vaccinations) OVER so_far)::BIGINT AS rolling_vaccinations,
       rolling_vaccinations / nullif(d.population, 0) * 100 AS percent_vaccinated
FROM deaths d JOIN typed v USING (location_name, report_date) WHERE v.sheet = 'vaccinations'
WINDOW so_far AS (PARTITION BY location_name ORDER BY report_date)"""

EPIDEMIC_ROLLING_VACCINATIONS = EPIDEMIC_VACCINATION_SNAPSHOT.replace(
    "deaths d", "countries d"
)
