"""Reference SQL for the named queries, written for DuckDB over the input tables.

Each text states what its query returns in plain SQL, independent of the Spark plan; the
tests run it over the same tables (registered as views under their names) and compare.
Queries whose results are not fixed by SQL (clustering, estimates, writes) have none.
"""

from __future__ import annotations

_INDICATORS = (
    "population, population_density, median_age, aged_65_older, aged_70_older, "
    "gdp_per_capita, extreme_poverty, cardiovasc_death_rate, diabetes_prevalence, "
    "female_smokers, male_smokers, handwashing_facilities, hospital_beds_per_thousand, "
    "life_expectancy, human_development_index"
)

_COUNT = (
    "CASE WHEN regexp_full_match({c}, '\\s*[0-9]+(\\.[0-9]+)?\\s*') "
    "THEN CAST(regexp_extract({c}, '[0-9]+(\\.[0-9]+)?') AS DOUBLE) END"
)
_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{1,2}}') "
    "THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) END"
)

# The newest line of each location: latest fetch, then greatest fetch id, then first line.
LATEST_ROWS_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location
                                 ORDER BY fetched_at DESC, fetch_id DESC, row_no ASC) AS rn
    FROM case_reports) WHERE rn = 1)"""


def trusted_rows_sql(source: str = "case_reports") -> str:
    """CTEs ``parsed`` and ``trusted`` over a relation with the case report columns."""
    return f"""
parsed AS (
  SELECT fetch_id, row_no, CAST(fetched_at AS TIMESTAMP) AS fetched_at, location,
         {_DATE.format(c='last_updated_date')} AS last_updated_date,
         {_COUNT.format(c='total_cases')} AS total_cases, new_cases,
         {_COUNT.format(c='total_deaths')} AS total_deaths, new_deaths,
         total_cases_per_million, total_deaths_per_million, remarks
  FROM {source}),
trusted AS (
  SELECT p.*, {', '.join('d.' + c.strip() for c in _INDICATORS.split(','))}, d.continent,
         CASE WHEN d.population <> 0 THEN p.total_cases / d.population * 1000 END
           AS cases_per_thousand
  FROM parsed p LEFT JOIN country_indicators d ON p.location = d.location)"""


TRUSTED_SQL = "WITH " + trusted_rows_sql()
LATEST_TRUSTED_SQL = "WITH " + LATEST_ROWS_SQL + "," + trusted_rows_sql("latest")

_HDI_BAND = """CASE WHEN human_development_index >= 0.8 THEN 'Very High HDI (≥0.8)'
            WHEN human_development_index >= 0.7 THEN 'High HDI (0.7-0.8)'
            WHEN human_development_index >= 0.55 THEN 'Medium HDI (0.55-0.7)'
            WHEN human_development_index IS NOT NULL THEN 'Low HDI (<0.55)' END"""


def _corr(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_pop({x}) * stddev_pop({y}) <> 0 "
            f"THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END")


def _summary(with_sql: str) -> str:
    return with_sql + """
SELECT continent, sum(total_cases) AS total_cases, sum(total_deaths) AS total_deaths,
       avg(cases_per_thousand) AS avg_cases_per_thousand
FROM trusted GROUP BY continent"""


def _counts(with_sql: str) -> str:
    return with_sql + """
SELECT continent, count(*) AS countries FROM trusted WHERE continent IS NOT NULL
GROUP BY continent ORDER BY countries DESC, continent"""


def _numeric(with_sql: str) -> str:
    return with_sql + """
SELECT count(*) AS total_records,
       avg(total_cases) AS avg_total_cases, max(total_cases) AS max_total_cases,
       avg(total_deaths) AS avg_total_deaths, max(total_deaths) AS max_total_deaths,
       avg(population) AS avg_population, max(population) AS max_population,
       avg(cases_per_thousand) AS avg_cases_per_thousand,
       max(cases_per_thousand) AS max_cases_per_thousand
FROM trusted"""


def _top(with_sql: str, ties: str) -> str:
    return with_sql + f"""
SELECT location, continent, total_cases, population, cases_per_thousand FROM trusted
WHERE total_cases IS NOT NULL ORDER BY total_cases DESC, {ties} LIMIT 10"""


def _correlations(with_sql: str) -> str:
    return with_sql + f"""
SELECT continent,
       {_corr('human_development_index', 'cases_per_thousand')} AS hdi_cases_correlation,
       {_corr('gdp_per_capita', 'cases_per_thousand')} AS gdp_cases_correlation,
       {_corr('population_density', 'cases_per_thousand')} AS density_cases_correlation,
       count(*) AS country_count, avg(human_development_index) AS avg_hdi,
       avg(gdp_per_capita) AS avg_gdp
FROM trusted
WHERE human_development_index IS NOT NULL AND gdp_per_capita IS NOT NULL
  AND population_density IS NOT NULL AND cases_per_thousand IS NOT NULL
GROUP BY continent ORDER BY hdi_cases_correlation DESC NULLS LAST, continent"""


def _bands(with_sql: str) -> str:
    return with_sql + f"""
SELECT {_HDI_BAND} AS hdi_category, count(*) AS countries,
       avg(cases_per_thousand) AS avg_cases_per_thousand,
       avg(total_deaths_per_million) AS avg_deaths_per_million
FROM trusted WHERE human_development_index IS NOT NULL
GROUP BY 1 ORDER BY avg_cases_per_thousand DESC NULLS LAST, hdi_category"""


_TRUSTED_COLUMNS = (
    "fetch_id, row_no, fetched_at, location, last_updated_date, total_cases, new_cases, "
    "total_deaths, new_deaths, total_cases_per_million, total_deaths_per_million, remarks, "
    + _INDICATORS + ", continent, cases_per_thousand"
)

_VALID_FEATURES = """
valid AS (SELECT * FROM trusted WHERE human_development_index > 0 AND gdp_per_capita > 0
          AND population_density > 0 AND cases_per_thousand IS NOT NULL)"""

_CASE_COLUMNS = (
    "fetch_id, row_no, CAST(fetched_at AS TIMESTAMP) AS fetched_at, iso_code, continent, "
    "location, last_updated_date, "
    "total_cases, new_cases, total_deaths, new_deaths, total_cases_per_million, "
    "total_deaths_per_million, remarks"
)

_UPDATE_COLUMNS = "batch_id, row_no, location, continent, " + _INDICATORS

_CHECKS = f"""
checks AS (
  SELECT c.fetch_id, c.row_no, c.location,
         ({_COUNT.format(c='c.total_cases')}) IS NULL AS bad_cases,
         ({_DATE.format(c='c.last_updated_date')}) IS NULL AS bad_date,
         c.location NOT IN (SELECT location FROM country_indicators) AS unknown_location
  FROM case_reports c)"""

# Indicators whose figures may have lost their decimal point.
_MISSING_POINT = (
    "population_density", "aged_65_older", "aged_70_older", "gdp_per_capita",
    "cardiovasc_death_rate", "handwashing_facilities", "human_development_index")

_LINES = """
lines AS (SELECT DISTINCT ON (fetch_id, row_no) * FROM case_reports)"""

REFERENCE_SQL = {
    "build_trusted": TRUSTED_SQL + f"\nSELECT {_TRUSTED_COLUMNS} FROM trusted",
    "trusted_partition_readback": TRUSTED_SQL + f"\nSELECT {_TRUSTED_COLUMNS} FROM trusted",
    "build_trusted_latest": LATEST_TRUSTED_SQL + f"\nSELECT {_TRUSTED_COLUMNS} FROM trusted",
    "trusted_continent_summary": _summary(TRUSTED_SQL),
    "continent_summary_latest": _summary(LATEST_TRUSTED_SQL),
    "continent_stats": _counts(TRUSTED_SQL),
    "continent_stats_latest": _counts(LATEST_TRUSTED_SQL),
    "numeric_summary": _numeric(TRUSTED_SQL),
    "numeric_summary_latest": _numeric(LATEST_TRUSTED_SQL),
    "top_countries": _top(TRUSTED_SQL, "location, fetch_id, row_no"),
    "top_countries_latest": _top(LATEST_TRUSTED_SQL, "location"),
    "correlation_analysis": _correlations(TRUSTED_SQL),
    "correlation_latest": _correlations(LATEST_TRUSTED_SQL),
    "hdi_analysis": _bands(TRUSTED_SQL),
    "hdi_analysis_latest": _bands(LATEST_TRUSTED_SQL),
    "latest_report_per_location": "WITH " + LATEST_ROWS_SQL + f"\nSELECT {_CASE_COLUMNS} FROM latest",
    "top_countries_per_continent": LATEST_TRUSTED_SQL + """
SELECT continent, CAST(rank AS INTEGER) AS rank, location, total_cases, cases_per_thousand
FROM (SELECT *, row_number() OVER (PARTITION BY continent
                                   ORDER BY total_cases DESC, location) AS rank
      FROM trusted WHERE total_cases IS NOT NULL AND continent IS NOT NULL)
WHERE rank <= 10""",
    "hdi_band_by_continent": LATEST_TRUSTED_SQL + f"""
SELECT continent, {_HDI_BAND} AS hdi_category, count(*) AS countries,
       avg(cases_per_thousand) AS avg_cases_per_thousand
FROM trusted WHERE human_development_index IS NOT NULL GROUP BY 1, 2""",
    "scaled_features": "WITH " + trusted_rows_sql() + "," + _VALID_FEATURES + """,
scales AS (SELECT stddev_samp(human_development_index) AS h, stddev_samp(gdp_per_capita) AS g,
                  stddev_samp(population_density) AS d FROM valid)
SELECT location,
       CASE WHEN coalesce(h, 0) <> 0 THEN human_development_index / h ELSE 0 END AS hdi_scaled,
       CASE WHEN coalesce(g, 0) <> 0 THEN gdp_per_capita / g ELSE 0 END AS gdp_scaled,
       CASE WHEN coalesce(d, 0) <> 0 THEN population_density / d ELSE 0 END AS density_scaled
FROM valid, scales""",
    "report_freshness": TRUSTED_SQL + """,
flags AS (
  SELECT CAST(fetched_at AS TIMESTAMP) AS fetched_at,
         continent IS NOT NULL AS c1, TRUE AS c2, total_cases IS NOT NULL AS c3,
         (human_development_index IS NOT NULL AND gdp_per_capita IS NOT NULL
          AND population_density IS NOT NULL AND cases_per_thousand IS NOT NULL) AS c4,
         human_development_index IS NOT NULL AS c5,
         coalesce(human_development_index > 0 AND gdp_per_capita > 0
                  AND population_density > 0 AND cases_per_thousand IS NOT NULL, FALSE) AS c6
  FROM trusted)
SELECT 'continent_stats' AS report, max(fetched_at) FILTER (WHERE c1) AS newest_fetched_at,
       count(*) FILTER (WHERE c1) AS lines FROM flags
UNION ALL SELECT 'numeric_summary', max(fetched_at), count(*) FROM flags
UNION ALL SELECT 'top_countries', max(fetched_at) FILTER (WHERE c3), count(*) FILTER (WHERE c3)
FROM flags
UNION ALL SELECT 'correlation_analysis', max(fetched_at) FILTER (WHERE c4),
       count(*) FILTER (WHERE c4) FROM flags
UNION ALL SELECT 'hdi_analysis', max(fetched_at) FILTER (WHERE c5), count(*) FILTER (WHERE c5)
FROM flags
UNION ALL SELECT 'clusters', max(fetched_at) FILTER (WHERE c6), count(*) FILTER (WHERE c6)
FROM flags
UNION ALL SELECT 'cluster_summary', max(fetched_at) FILTER (WHERE c6), count(*) FILTER (WHERE c6)
FROM flags""",
    "insert_if_absent": f"""
SELECT {_UPDATE_COLUMNS} FROM indicator_updates
WHERE location IS NOT NULL
  AND location NOT IN (SELECT location FROM country_indicators)""",
    "dedupe_first_wins": f"""
SELECT {_UPDATE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY batch_id, row_no) AS rn
  FROM indicator_updates WHERE location IS NOT NULL) WHERE rn = 1""",
    "rejected_indicator_rows": """
WITH firsts AS (
  SELECT location, min(batch_id) AS b FROM indicator_updates
  WHERE location IS NOT NULL GROUP BY location),
first_rows AS (
  SELECT u.location, min(u.row_no) AS r FROM indicator_updates u
  JOIN firsts f ON u.location = f.location AND u.batch_id = f.b GROUP BY u.location)
SELECT u.batch_id, u.row_no, u.location,
       CASE WHEN u.location IS NULL THEN 'null_location'
            WHEN u.location IN (SELECT location FROM country_indicators) THEN 'already_stored'
            WHEN u.batch_id > f.b THEN 'already_stored'
            WHEN u.row_no > fr.r THEN 'repeated_in_batch' END AS reason
FROM indicator_updates u
LEFT JOIN firsts f ON u.location = f.location
LEFT JOIN first_rows fr ON u.location = fr.location
WHERE u.location IS NULL
   OR u.location IN (SELECT location FROM country_indicators)
   OR u.batch_id > f.b OR u.row_no > fr.r""",
    "indicator_value_changes": "WITH j AS (SELECT u.*, "
    + ", ".join(f"d.{c.strip()} AS s_{c.strip()}" for c in ("continent," + _INDICATORS).split(","))
    + " FROM indicator_updates u JOIN country_indicators d ON u.location = d.location),"
    + "\nk AS (SELECT batch_id, row_no, location, CAST("
    + " + ".join(f"CASE WHEN {c.strip()} IS DISTINCT FROM s_{c.strip()} THEN 1 ELSE 0 END"
                 for c in ("continent," + _INDICATORS).split(","))
    + " AS INTEGER) AS changed, CASE "
    + " ".join(f"WHEN {c.strip()} IS DISTINCT FROM s_{c.strip()} THEN '{c.strip()}'"
               for c in ("continent," + _INDICATORS).split(","))
    + " END AS first_changed FROM j)"
    + "\nSELECT batch_id, row_no, location, changed, first_changed FROM k WHERE changed > 0",
    "dedupe_repeated_reports": "WITH " + _LINES + f"\nSELECT {_CASE_COLUMNS} FROM lines",
    "quarantine_bad_reports": "WITH " + _CHECKS + """
SELECT fetch_id, row_no, location,
       CASE WHEN bad_cases THEN 'bad_cases' WHEN bad_date THEN 'bad_date'
            ELSE 'unknown_location' END AS reason
FROM checks WHERE bad_cases OR bad_date OR unknown_location""",
    "validation_summary": "WITH " + _CHECKS + """
SELECT 'bad_cases' AS check_name, count(*) FILTER (WHERE bad_cases) AS failing,
       count(*) AS rows FROM checks
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE bad_date), count(*) FROM checks
UNION ALL SELECT 'unknown_location', count(*) FILTER (WHERE unknown_location), count(*)
FROM checks""",
    "unmatched_locations": """
WITH names AS (
  SELECT location, count(*) AS reports, CAST(min(fetched_at) AS TIMESTAMP) AS first_fetched_at,
         CAST(max(fetched_at) AS TIMESTAMP) AS last_fetched_at
  FROM case_reports WHERE location NOT IN (SELECT location FROM country_indicators)
  GROUP BY location)
SELECT n.location, n.reports, n.first_fetched_at, n.last_fetched_at,
       min(d.location) AS close_match
FROM names n LEFT JOIN country_indicators d
  ON lower(nfc_normalize(trim(n.location))) = lower(nfc_normalize(trim(d.location)))
GROUP BY 1, 2, 3, 4""",
    "continent_mismatches": """
SELECT d.continent AS stored_continent, c.continent AS reported_continent, count(*) AS rows
FROM case_reports c JOIN country_indicators d ON c.location = d.location
WHERE c.continent IS NOT NULL AND d.continent IS NOT NULL AND c.continent <> d.continent
GROUP BY 1, 2""",
    "iso_code_conflicts": """
SELECT location, count(*) AS codes, list_sort(list(iso_code)) AS code_list
FROM (SELECT DISTINCT location, iso_code FROM case_reports WHERE iso_code IS NOT NULL)
GROUP BY location HAVING count(*) >= 2""",
    "reports_per_location": """
SELECT location, count(*) AS reports,
       count(*) / (SELECT count(*) FROM case_reports)::DOUBLE AS share
FROM case_reports GROUP BY location""",
    "location_history": f"""
SELECT location, count(DISTINCT fetch_id) AS files,
       count(DISTINCT (fetch_id, row_no)) AS lines,
       CAST(min(fetched_at) AS TIMESTAMP) AS first_fetched_at,
       CAST(max(fetched_at) AS TIMESTAMP) AS last_fetched_at,
       min({_DATE.format(c='last_updated_date')}) AS first_date,
       max({_DATE.format(c='last_updated_date')}) AS last_date,
       max({_COUNT.format(c='total_cases')}) AS max_total_cases
FROM case_reports GROUP BY location""",
    "fetch_profile": """
SELECT fetch_id, CAST(max(fetched_at) AS TIMESTAMP) AS fetched_at,
       count(DISTINCT row_no) AS lines,
       count(*) // count(DISTINCT row_no) AS copies,
       count(DISTINCT location) AS locations,
       count(DISTINCT row_no) - count(DISTINCT location) AS twice_listed
FROM case_reports GROUP BY fetch_id""",
    "dimension_profile": "WITH long AS ("
    + "\nUNION ALL ".join(f"SELECT '{c.strip()}' AS column_name, {c.strip()} AS value "
                          "FROM country_indicators" for c in _INDICATORS.split(","))
    + """)
SELECT column_name, count(value) AS non_null, count(*) - count(value) AS nulls,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM long GROUP BY column_name""",
    "late_reports": "WITH " + _LINES + f""",
dated AS (SELECT fetch_id, row_no, location, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
                 {_DATE.format(c='last_updated_date')} AS report_date FROM lines),
scored AS (
  SELECT *, max(report_date) OVER (PARTITION BY location ORDER BY fetched_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
             AS newest_before
  FROM dated WHERE report_date IS NOT NULL)
SELECT fetch_id, row_no, location, fetched_at, report_date, newest_before
FROM scored WHERE report_date < newest_before""",
    "cumulative_regressions": "WITH " + _LINES + f""",
counted AS (SELECT fetch_id, row_no, location, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
                   {_COUNT.format(c='total_cases')} AS total_cases FROM lines),
ordered AS (
  SELECT *, lag(total_cases) OVER (PARTITION BY location
                                   ORDER BY fetched_at, fetch_id, row_no) AS previous_cases
  FROM counted WHERE total_cases IS NOT NULL)
SELECT fetch_id, row_no, location, fetched_at, total_cases, previous_cases,
       previous_cases - total_cases AS decrease
FROM ordered WHERE total_cases < previous_cases""",
    "daily_new_cases_by_continent": f"""
WITH dated AS (
  SELECT *, {_DATE.format(c='last_updated_date')} AS report_date FROM case_reports),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location, report_date
                                 ORDER BY fetched_at DESC, fetch_id DESC, row_no) AS rn
    FROM dated WHERE report_date IS NOT NULL) WHERE rn = 1)
SELECT d.continent, n.report_date, count(*) AS locations, sum(n.new_cases) AS new_cases,
       sum(n.new_deaths) AS new_deaths
FROM newest n LEFT JOIN country_indicators d ON n.location = d.location
GROUP BY 1, 2""",
    "cases_per_thousand_history": f"""
WITH dated AS (
  SELECT *, {_DATE.format(c='last_updated_date')} AS report_date FROM case_reports),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location, report_date
                                 ORDER BY fetched_at DESC, fetch_id DESC, row_no) AS rn
    FROM dated WHERE report_date IS NOT NULL) WHERE rn = 1)
SELECT n.location, d.continent, n.report_date, {_COUNT.format(c='n.total_cases')} AS total_cases,
       CASE WHEN d.population <> 0
            THEN {_COUNT.format(c='n.total_cases')} / d.population * 1000 END AS cases_per_thousand
FROM newest n JOIN country_indicators d ON n.location = d.location""",
    "daily_case_series": f"""
WITH counted AS (
  SELECT *, {_DATE.format(c='last_updated_date')} AS day, {_COUNT.format(c='total_cases')} AS n
  FROM case_reports),
newest AS (
  SELECT location, day, n FROM (
    SELECT *, row_number() OVER (PARTITION BY location, day
                                 ORDER BY fetched_at DESC, fetch_id DESC, row_no) AS rn
    FROM counted WHERE day IS NOT NULL AND n IS NOT NULL) WHERE rn = 1),
days AS (
  SELECT location, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP),
           CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM newest GROUP BY location),
filled AS (
  SELECT d.location, d.day, n.n IS NOT NULL AS reported,
         last_value(n.n IGNORE NULLS) OVER (PARTITION BY d.location ORDER BY d.day) AS total_cases
  FROM days d LEFT JOIN newest n ON d.location = n.location AND d.day = n.day),
steps AS (
  SELECT *, total_cases - lag(total_cases) OVER (PARTITION BY location ORDER BY day) AS new_cases
  FROM filled)
SELECT *, CASE WHEN row_number() OVER (PARTITION BY location ORDER BY day) > 7
               THEN avg(new_cases) OVER (PARTITION BY location ORDER BY day
                                         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
          END AS mean_new_cases
FROM steps""",
    "repair_indicators": "WITH flags AS (SELECT *, " + ", ".join(
        f"coalesce({c} = floor({c}) AND {c} BETWEEN 1 AND 999999 AND {c} % 10 <> 0, FALSE) AS p_{c}"
        for c in _MISSING_POINT) + " FROM country_indicators)\nSELECT location, continent, "
    + ", ".join(f"CASE WHEN p_{c} THEN {c} / 1000 ELSE {c} END AS {c}" if c in _MISSING_POINT else c
                for c in _INDICATORS.split(", "))
    + ", CAST(" + " + ".join(f"CAST(p_{c} AS INTEGER)" for c in _MISSING_POINT)
    + " AS INTEGER) AS repaired FROM flags",
    "indicator_history": f"""
WITH sent AS (
  SELECT location, batch_id AS from_batch, continent, {_INDICATORS} FROM (
    SELECT *, row_number() OVER (PARTITION BY location, batch_id ORDER BY row_no DESC) AS rn
    FROM indicator_updates WHERE location IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT location, NULL, continent, {_INDICATORS} FROM country_indicators),
compared AS (
  SELECT *, row(continent, {_INDICATORS}) AS figures,
         lag(row(continent, {_INDICATORS})) OVER w AS before, row_number() OVER w AS place
  FROM sent WINDOW w AS (PARTITION BY location ORDER BY from_batch NULLS FIRST))
SELECT location, row_number() OVER w AS version, from_batch, lead(from_batch) OVER w AS to_batch,
       continent, {_INDICATORS}
FROM compared WHERE place = 1 OR figures IS DISTINCT FROM before
WINDOW w AS (PARTITION BY location ORDER BY from_batch NULLS FIRST)""",
    "stale_locations": f"""
WITH feed AS (SELECT CAST(max(CAST(fetched_at AS TIMESTAMP)) AS DATE) AS day FROM case_reports),
per_name AS (
  SELECT location, max({_DATE.format(c='last_updated_date')}) AS last_report_date,
         CAST(max(fetched_at) AS TIMESTAMP) AS last_fetched_at, count(*) AS reports
  FROM case_reports WHERE location IN (SELECT location FROM country_indicators)
  GROUP BY location)
SELECT p.location, p.last_report_date, p.last_fetched_at, p.reports,
       CAST(date_diff('day', p.last_report_date, f.day) AS INTEGER) AS lag_days
FROM per_name p, feed f
WHERE p.last_report_date IS NULL OR date_diff('day', p.last_report_date, f.day) > 7""",
    "merge_reports_by_location": "WITH " + LATEST_ROWS_SQL + f"\nSELECT {_CASE_COLUMNS} FROM latest",
}

REFERENCE_SQL["reconcile_rollups"] = f"""
WITH names AS (SELECT 'World' AS rollup
               UNION SELECT continent FROM country_indicators WHERE continent IS NOT NULL),
lines AS (SELECT fetch_id, location, {_COUNT.format(c='total_cases')} AS cases FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, location ORDER BY row_no) AS rn FROM case_reports)
  WHERE rn = 1),
listed AS (SELECT l.fetch_id, n.rollup, l.cases AS published FROM lines l JOIN names n ON l.location = n.rollup)
SELECT p.fetch_id, p.rollup, p.published, count(l.cases) AS counted,
       count(d.location) - count(l.cases) AS missing, sum(l.cases) AS summed,
       p.published - sum(l.cases) AS difference
FROM listed p
LEFT JOIN country_indicators d ON d.continent IS NOT NULL AND (p.rollup = 'World' OR d.continent = p.rollup)
     AND d.location NOT IN (SELECT rollup FROM names)
LEFT JOIN lines l ON l.fetch_id = p.fetch_id AND l.location = d.location
GROUP BY p.fetch_id, p.rollup, p.published"""

# Streaming queries end with the same content as their batch counterparts.
REFERENCE_SQL.update({
    "stream_trusted_rows": REFERENCE_SQL["build_trusted"],
    "stream_latest_per_location": REFERENCE_SQL["latest_report_per_location"],
    "stream_continent_totals_latest": REFERENCE_SQL["continent_summary_latest"],
    "stream_dedupe_reports": REFERENCE_SQL["dedupe_repeated_reports"],
    "stream_quarantine_reports": REFERENCE_SQL["quarantine_bad_reports"],
    "stream_unmatched_locations": REFERENCE_SQL["unmatched_locations"],
    "stream_fetch_counts_hourly": """
SELECT date_trunc('hour', CAST(fetched_at AS TIMESTAMP)) AS window_start,
       date_trunc('hour', CAST(fetched_at AS TIMESTAMP)) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT (fetch_id, row_no)) AS lines, count(DISTINCT fetch_id) AS files,
       count(DISTINCT location) AS locations
FROM case_reports GROUP BY 1, 2""",
})
