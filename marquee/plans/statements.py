"""SQL statements (DuckDB dialect) that state what some jobs return, over the raw tables.

They read the raw tables as views named after them and use the jobs'
default run and series. The test suite runs each statement and compares it
with the Spark job; they are specifications, not the implementation.
"""

FIRST_RUN = "'run_2024-03-01'"
SERIES = "'IDX_URBAN_ALL'"

# Cleaning rules of one run: dedupe (titled, newest, smallest title), ids and titles required,
# dates parsed from YYYY[-M[M][-D[D]]], amounts above 1000, runtime 1..600.
_CLEAN = f"""
batch AS (SELECT * FROM movies_metadata WHERE batch_id = {FIRST_RUN}),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY movie_id
      ORDER BY title IS NULL, extracted_at DESC, title ASC NULLS FIRST, release_date ASC NULLS FIRST,
               runtime ASC NULLS FIRST, budget ASC NULLS FIRST, revenue ASC NULLS FIRST,
               popularity ASC NULLS FIRST, original_language ASC NULLS FIRST, genres ASC NULLS FIRST) AS rn
    FROM batch) WHERE rn = 1),
parsed AS (
  SELECT *, regexp_replace(release_date, '^\\s+|\\s+$', '', 'g') AS _t FROM deduped
  WHERE movie_id IS NOT NULL AND title IS NOT NULL),
clean AS (
  SELECT movie_id, title,
    CASE WHEN regexp_full_match(_t, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?') THEN
      TRY_CAST(printf('%s-%02d-%02d', split_part(_t, '-', 1),
                      CAST(coalesce(nullif(split_part(_t, '-', 2), ''), '1') AS INTEGER),
                      CAST(coalesce(nullif(split_part(_t, '-', 3), ''), '1') AS INTEGER)) AS DATE)
    END AS release_date,
    CASE WHEN runtime BETWEEN 1 AND 600 THEN runtime END AS runtime,
    CASE WHEN budget > 1000 THEN budget END AS budget,
    CASE WHEN revenue > 1000 THEN revenue END AS revenue,
    popularity, original_language, genres
  FROM parsed)"""

_GENRES = """
genres AS (
  SELECT movie_id, genre_name FROM (
    SELECT movie_id, trim(unnest(string_split(genres, '|')), ' ') AS genre_name FROM clean)
  WHERE genre_name <> '')"""

_SUMMARY = """
summary AS (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS rating_count FROM ratings GROUP BY movie_id)"""

_OBSERVATIONS = """
observations AS (
  SELECT series_id, fetched_at, substr(o['date'], 1, 7) AS year_month, TRY_CAST(o['value'] AS DOUBLE) AS cpi_value
  FROM (SELECT series_id, fetched_at, unnest(payload.observations) AS o FROM cpi_observations)
  WHERE o IS NOT NULL AND (o['date'] IS NOT NULL OR o['value'] IS NOT NULL)
    AND o['value'] IS DISTINCT FROM '.')"""

_SERIES = f"""
{_OBSERVATIONS.strip()},
series AS (
  SELECT year_month, arg_max(cpi_value, fetched_at) AS cpi_value FROM observations
  WHERE series_id = {SERIES} AND cpi_value IS NOT NULL AND year_month IS NOT NULL
  GROUP BY year_month)"""

RATING_SUMMARY = f"WITH {_SUMMARY.strip()} SELECT * FROM summary"

JSON_OBSERVATIONS = f"WITH {_OBSERVATIONS.strip()} SELECT * FROM observations"

CPI_EXTRACT = f"WITH {_SERIES.strip()} SELECT * FROM series"

PERIOD_CHANGE = f"""WITH {_SERIES.strip()}
SELECT year_month, cpi_value,
  CASE WHEN lag(cpi_value, 12) OVER w <> 0 THEN (cpi_value / lag(cpi_value, 12) OVER w - 1) * 100 END AS yoy_pct_change
FROM series WINDOW w AS (ORDER BY year_month)"""

PERIOD_CHANGE_CALENDAR = f"""WITH {_SERIES.strip()},
idx AS (SELECT *, CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS m
        FROM series)
SELECT a.year_month, a.cpi_value,
  CASE WHEN b.cpi_value <> 0 THEN (a.cpi_value / b.cpi_value - 1) * 100 END AS yoy_pct_change
FROM idx a LEFT JOIN idx b ON b.m = a.m - 12"""

CPI_MISSING_MONTHS = f"""WITH {_SERIES.strip()},
span AS (SELECT CAST(min(year_month) || '-01' AS DATE) AS lo, CAST(max(year_month) || '-01' AS DATE) AS hi FROM series),
months AS (SELECT strftime(d, '%Y-%m') AS year_month
           FROM span, generate_series(lo, hi, INTERVAL 1 MONTH) AS t(d) WHERE d > lo AND d < hi)
SELECT year_month FROM months WHERE year_month NOT IN (SELECT year_month FROM series)"""

DEDUPE_BY_KEY = f"WITH {_CLEAN.strip()} SELECT * FROM deduped"

REQUIRE_COLUMNS = f"""SELECT movie_id, title, release_date, batch_id, extracted_at FROM movies_metadata
WHERE batch_id = {FIRST_RUN} AND movie_id IS NOT NULL AND title IS NOT NULL"""

NULL_BELOW_FLOOR = """SELECT movie_id, batch_id, extracted_at,
  CASE WHEN budget > 1000 THEN budget END AS budget, CASE WHEN revenue > 1000 THEN revenue END AS revenue
FROM movies_metadata"""

NULL_OUTSIDE_RANGE = """SELECT movie_id, batch_id, extracted_at, CASE WHEN runtime BETWEEN 1 AND 600 THEN runtime END AS runtime
FROM movies_metadata"""

PARSE_DATE = """WITH t AS (SELECT *, regexp_replace(release_date, '^\\s+|\\s+$', '', 'g') AS _t FROM movies_metadata)
SELECT movie_id, batch_id, release_date,
  CASE WHEN regexp_full_match(_t, '[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?') THEN
    TRY_CAST(printf('%s-%02d-%02d', split_part(_t, '-', 1),
                    CAST(coalesce(nullif(split_part(_t, '-', 2), ''), '1') AS INTEGER),
                    CAST(coalesce(nullif(split_part(_t, '-', 3), ''), '1') AS INTEGER)) AS DATE)
  END AS parsed
FROM t"""

CLEAN_CATALOG = f"WITH {_CLEAN.strip()} SELECT * FROM clean"

ROI = f"""WITH {_CLEAN.strip()}
SELECT movie_id, budget, revenue,
  CASE WHEN budget > 0 AND revenue IS NOT NULL THEN (CAST(revenue AS DOUBLE) - budget) / budget END AS roi
FROM clean"""

CONFORM_SCHEMA = f"""WITH {_CLEAN.strip()}
SELECT movie_id, title, original_language, runtime AS runtime_minutes, release_date,
  CAST(budget AS DECIMAL(14,2)) AS budget_usd, CAST(revenue AS DECIMAL(14,2)) AS revenue_usd,
  CAST(CASE WHEN NOT isnan(popularity) THEN round(popularity, 4) END AS DECIMAL(10,4)) AS popularity_score
FROM clean"""

ENRICH_LEFT = f"""WITH {_CLEAN.strip()}, {_SUMMARY.strip()}
SELECT c.movie_id, c.title, c.popularity, s.avg_rating, CASE WHEN s.rating_count > 0 THEN s.rating_count END AS rating_count
FROM clean c LEFT JOIN summary s ON s.movie_id = c.movie_id"""

MOVIE_GENRES = f"WITH {_CLEAN.strip()}, {_GENRES.strip()} SELECT * FROM genres"

DISTINCT_MEMBERS = f"""WITH {_CLEAN.strip()}, {_GENRES.strip()}
SELECT DISTINCT 'month' AS kind, strftime(release_date, '%Y-%m') AS member FROM clean WHERE release_date IS NOT NULL
UNION
SELECT DISTINCT 'genre' AS kind, genre_name AS member FROM genres"""

STAGE_COUNTS = f"""WITH {_CLEAN.strip()}, {_GENRES.strip()}, {_SERIES.strip()}
SELECT 'movie_facts' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT 'movie_genres', count(*) FROM genres
UNION ALL SELECT 'cpi', count(*) FROM series"""

DIM_GENRE = f"""WITH {_CLEAN.strip()}, {_GENRES.strip()}
SELECT row_number() OVER (ORDER BY genre_name) AS genre_key, genre_name FROM (SELECT DISTINCT genre_name FROM genres)"""

DIM_DATE = f"""WITH {_CLEAN.strip()},
months AS (SELECT DISTINCT CAST(date_trunc('month', release_date) AS DATE) AS full_date FROM clean WHERE release_date IS NOT NULL)
SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date,
  CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
  CAST(quarter(full_date) AS INTEGER) AS quarter, strftime(full_date, '%Y-%m') AS year_month
FROM months"""

CHECK_STATUS_HISTORY = """SELECT check_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'PASS') AS n_pass, count(*) FILTER (WHERE status = 'WARN') AS n_warn,
  count(*) FILTER (WHERE status = 'FAIL') AS n_fail, count(DISTINCT batch_id) AS batches,
  arg_max(status, (run_timestamp, run_id)) FILTER (WHERE run_timestamp IS NOT NULL) AS last_status
FROM validation_log GROUP BY check_name"""

LATEST_VALIDATION_REPORT = """SELECT * FROM validation_log
WHERE batch_id = (SELECT batch_id FROM validation_log WHERE run_timestamp IS NOT NULL
                  ORDER BY run_timestamp DESC, batch_id DESC LIMIT 1)
ORDER BY check_name, run_id"""

_MOVIE_CHECKS = f"""WITH {_CLEAN.strip()},
stats AS (SELECT count(*) AS n, count(*) FILTER (WHERE title IS NULL OR title = '') AS blank,
                 (SELECT count(*) FROM (SELECT movie_id FROM clean GROUP BY movie_id HAVING count(*) > 1)) AS dups
          FROM clean)"""

ROW_COUNT_MIN_THRESHOLD = f"""{_MOVIE_CHECKS}
SELECT 'row_count_min_threshold' AS check_name, CASE WHEN n >= 1000 THEN 'PASS' ELSE 'FAIL' END AS status,
  CAST(n AS VARCHAR) || ' movies loaded' AS details, n AS value FROM stats"""

NO_NULL_MOVIE_TITLES = f"""{_MOVIE_CHECKS}
SELECT 'no_null_movie_titles' AS check_name, CASE WHEN blank = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CAST(blank AS VARCHAR) || ' rows with null/blank title' AS details, blank AS value FROM stats"""

DUPLICATE_MOVIE_IDS = f"""{_MOVIE_CHECKS}
SELECT 'duplicate_movie_ids' AS check_name, CASE WHEN dups = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CAST(dups AS VARCHAR) || ' duplicate movie_ids' AS details, dups AS value FROM stats"""

_FACTS = f"""WITH {_CLEAN.strip()}, {_SUMMARY.strip()}, {_SERIES.strip()},
months AS (SELECT DISTINCT strftime(release_date, '%Y-%m') AS year_month FROM clean WHERE release_date IS NOT NULL),
facts AS (
  SELECT c.movie_id, strftime(c.release_date, '%Y-%m') AS year_month,
    CAST(round(s.avg_rating, 3) AS DECIMAL(4,3)) AS avg_rating,
    s.rating_count,
    CAST(c.revenue AS DECIMAL(14,2)) AS revenue_usd, CAST(c.budget AS DECIMAL(14,2)) AS budget_usd,
    (c.release_date IS NOT NULL) AS dated,
    (strftime(c.release_date, '%Y-%m') IN (SELECT year_month FROM series)) AS indexed
  FROM clean c LEFT JOIN summary s ON s.movie_id = c.movie_id)"""

_BRIDGE = f"""{_GENRES.strip()},
links AS (SELECT DISTINCT movie_id, genre_name FROM genres)"""

DIM_MOVIE = f"""WITH {_CLEAN.strip()}
SELECT row_number() OVER (ORDER BY movie_id) AS movie_key, movie_id, title, original_language,
  runtime AS runtime_minutes, release_date, CAST(budget AS DECIMAL(14,2)) AS budget_usd,
  CAST(revenue AS DECIMAL(14,2)) AS revenue_usd,
  CAST(CASE WHEN NOT isnan(popularity) THEN round(popularity, 4) END AS DECIMAL(10,4)) AS popularity_score,
  (SELECT max(extracted_at) FROM batch) AS created_at
FROM clean"""

DIM_CPI = f"""WITH {_SERIES.strip()}
SELECT row_number() OVER (ORDER BY year_month) AS cpi_key, year_month,
  CAST(round(cpi_value, 3) AS DECIMAL(10,3)) AS cpi_value,
  CAST(round(CASE WHEN lag(cpi_value, 12) OVER w <> 0 THEN (cpi_value / lag(cpi_value, 12) OVER w - 1) * 100 END, 3)
       AS DECIMAL(6,3)) AS yoy_pct_change
FROM series WINDOW w AS (ORDER BY year_month)"""

GENRE_REVENUE = f"""{_FACTS}, {_BRIDGE}
SELECT genre_name, count(DISTINCT f.movie_id) AS movie_count, sum(revenue_usd) AS total_revenue,
  avg(CAST(revenue_usd AS DOUBLE)) AS avg_revenue_per_movie, avg(CAST(avg_rating AS DOUBLE)) AS avg_rating
FROM facts f JOIN links l ON l.movie_id = f.movie_id
WHERE revenue_usd IS NOT NULL GROUP BY genre_name"""

GENRE_REVENUE_TREND = f"""{_FACTS}, {_BRIDGE}
SELECT genre_name, CAST(substr(year_month, 1, 4) AS INTEGER) AS year, count(DISTINCT f.movie_id) AS movie_count,
  sum(revenue_usd) AS total_revenue, avg(CAST(revenue_usd AS DOUBLE)) AS avg_revenue_per_movie,
  avg(CAST(avg_rating AS DOUBLE)) AS avg_rating
FROM facts f JOIN links l ON l.movie_id = f.movie_id
WHERE revenue_usd IS NOT NULL AND year_month IS NOT NULL GROUP BY genre_name, year"""

CPI_VS_BOXOFFICE = f"""{_FACTS},
dim_cpi AS ({DIM_CPI})
SELECT f.year_month, c.cpi_value, c.yoy_pct_change, sum(f.revenue_usd) AS monthly_revenue,
  count(*) AS movies_released
FROM facts f JOIN dim_cpi c ON c.year_month = f.year_month
GROUP BY f.year_month, c.cpi_value, c.yoy_pct_change ORDER BY f.year_month"""

LOAD_WAREHOUSE = f"""{_FACTS}, {_BRIDGE}
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM months) AS row_count
UNION ALL SELECT 'dim_cpi', (SELECT count(*) FROM series)
UNION ALL SELECT 'dim_genre', (SELECT count(DISTINCT genre_name) FROM links)
UNION ALL SELECT 'dim_movie', (SELECT count(*) FROM facts)
UNION ALL SELECT 'dim_movie_genre', (SELECT count(*) FROM links)
UNION ALL SELECT 'fact_movie_performance', (SELECT count(*) FROM facts)"""

CPI_COVERAGE = f"""{_FACTS},
v AS (SELECT count(*) FILTER (WHERE dated AND NOT indexed) AS v FROM facts)
SELECT 'cpi_coverage' AS check_name, CASE WHEN v > 0 THEN 'WARN' ELSE 'PASS' END AS status,
  CAST(v AS VARCHAR) || ' fact rows missing a CPI match' AS details, v AS value FROM v"""

RATING_WITHIN_BOUNDS = f"""{_FACTS},
v AS (SELECT count(*) FILTER (WHERE avg_rating < 0 OR avg_rating > 5) AS v FROM facts)
SELECT 'rating_within_bounds' AS check_name, CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CAST(v AS VARCHAR) || ' ratings outside [0,5]' AS details, v AS value FROM v"""

REVENUE_NON_NEGATIVE = f"""{_FACTS},
v AS (SELECT count(*) FILTER (WHERE revenue_usd < 0) AS v FROM facts)
SELECT 'revenue_non_negative' AS check_name, CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CAST(v AS VARCHAR) || ' negative revenue rows' AS details, v AS value FROM v"""

# The genre cleaning of every run: per run and movie the same preference as above.
_GENRES_BY_RUN = """
deduped_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, movie_id
      ORDER BY title IS NULL, extracted_at DESC, title ASC NULLS FIRST, release_date ASC NULLS FIRST,
               runtime ASC NULLS FIRST, budget ASC NULLS FIRST, revenue ASC NULLS FIRST,
               popularity ASC NULLS FIRST, original_language ASC NULLS FIRST, genres ASC NULLS FIRST) AS rn
    FROM movies_metadata) WHERE rn = 1),
names AS (
  SELECT batch_id, genre_name FROM (
    SELECT batch_id, trim(unnest(string_split(genres, '|')), ' ') AS genre_name
    FROM deduped_all WHERE movie_id IS NOT NULL AND title IS NOT NULL)
  WHERE genre_name <> '')"""

INSERT_IF_ABSENT = f"""WITH {_GENRES_BY_RUN.strip()},
firsts AS (SELECT genre_name, min(batch_id) AS first_batch FROM names
           WHERE batch_id >= {FIRST_RUN} GROUP BY genre_name)
SELECT row_number() OVER (ORDER BY first_batch, genre_name) AS genre_key, genre_name, first_batch FROM firsts"""

def clean_for(run: str, suffix: str) -> str:
    """The cleaning CTEs for another run, with every CTE name given ``suffix``."""
    text = _CLEAN.replace(FIRST_RUN, run)
    for name in ("batch", "deduped", "parsed", "clean"):
        text = text.replace(f"{name} AS (", f"{name}{suffix} AS (")
        text = text.replace(f"FROM {name})", f"FROM {name}{suffix})").replace(f"FROM {name}\n", f"FROM {name}{suffix}\n")
    return text


CPI_REVENUE_CORRELATION = f"""WITH monthly AS ({CPI_VS_BOXOFFICE}),
pairs AS (SELECT CAST(cpi_value AS DOUBLE) AS x, CAST(monthly_revenue AS DOUBLE) AS y FROM monthly
         WHERE cpi_value IS NOT NULL AND monthly_revenue IS NOT NULL)
SELECT count(*) AS n_months,
  CASE WHEN stddev_samp(x) * stddev_samp(y) <> 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END
    AS correlation
FROM pairs"""

INFLATION_ADJUSTED_REVENUE = f"""WITH monthly AS ({CPI_VS_BOXOFFICE}),
dim AS ({DIM_CPI}),
ref AS (SELECT CAST(cpi_value AS DOUBLE) AS level FROM dim ORDER BY year_month DESC LIMIT 1)
SELECT year_month, monthly_revenue,
  CAST(monthly_revenue AS DOUBLE) * (SELECT level FROM ref) / CAST(cpi_value AS DOUBLE) AS real_revenue
FROM monthly"""

FACT_BATCH_REPLACE = f"""WITH {_CLEAN.strip()}, {clean_for("'run_2024-03-02'", "_2").strip()}
SELECT 'run_2024-03-01' AS load_batch_id, 3 AS after_step, count(*) AS fact_rows FROM clean
UNION ALL SELECT 'run_2024-03-02', 3, count(*) FROM clean_2
UNION ALL SELECT 'run_2024-03-02', 4, count(*) FROM clean_2"""

SECOND_RUN = "'run_2024-03-02'"

# Reloading a run leaves the table sizes of a single load.
BATCH_RERUN = LOAD_WAREHOUSE

FACT_REFERENTIAL_INTEGRITY = f"""{_FACTS},
v AS (SELECT count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM clean)) AS v FROM facts)
SELECT 'fact_referential_integrity' AS check_name, CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CAST(v AS VARCHAR) || ' orphaned fact rows' AS details, v AS value FROM v"""

_CHECK_ROWS = " UNION ALL ".join(
    f"SELECT check_name, status, details FROM ({q})"
    for q in (ROW_COUNT_MIN_THRESHOLD, NO_NULL_MOVIE_TITLES, FACT_REFERENTIAL_INTEGRITY, REVENUE_NON_NEGATIVE,
              RATING_WITHIN_BOUNDS, CPI_COVERAGE, DUPLICATE_MOVIE_IDS))

VALIDATION_RUN = f"SELECT {FIRST_RUN} AS batch_id, check_name, status, details FROM ({_CHECK_ROWS})"

# The scheduled run returns the check rows of its load.
DAILY_REFRESH = VALIDATION_RUN

VALIDATION_VERDICT = f"""SELECT {FIRST_RUN} AS batch_id,
  CASE WHEN count(*) FILTER (WHERE status = 'FAIL') > 0 THEN 'FAILED' ELSE 'PASSED' END AS overall,
  count(*) FILTER (WHERE status = 'PASS') AS n_pass, count(*) FILTER (WHERE status = 'WARN') AS n_warn,
  count(*) FILTER (WHERE status = 'FAIL') AS n_fail
FROM ({_CHECK_ROWS})"""

RESOLVE_BRIDGE_KEYS = f"""WITH {_CLEAN.strip()}, {_GENRES.strip()},
mk AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS movie_key FROM clean),
gk AS (SELECT genre_name, row_number() OVER (ORDER BY genre_name) AS genre_key FROM (SELECT DISTINCT genre_name FROM genres))
SELECT DISTINCT movie_key, genre_key FROM genres JOIN mk USING (movie_id) JOIN gk USING (genre_name)"""

BRIDGE_LOAD = f"""WITH {_CLEAN.strip()}, {clean_for(SECOND_RUN, "_2").strip()},
both_runs AS (SELECT movie_id, genres FROM clean UNION ALL SELECT movie_id, genres FROM clean_2)
SELECT DISTINCT movie_id, genre_name FROM (
  SELECT movie_id, trim(unnest(string_split(genres, '|')), ' ') AS genre_name FROM both_runs)
WHERE genre_name <> ''"""

_CONFORMED = [
    ("title", "{t}.title"),
    ("original_language", "{t}.original_language"),
    ("runtime_minutes", "{t}.runtime"),
    ("release_date", "{t}.release_date"),
    ("budget_usd", "CAST({t}.budget AS DECIMAL(14,2))"),
    ("revenue_usd", "CAST({t}.revenue AS DECIMAL(14,2))"),
    ("popularity_score", "CAST(CASE WHEN NOT isnan({t}.popularity) THEN round({t}.popularity, 4) END AS DECIMAL(10,4))"),
]

UPSERT = f"""WITH {_CLEAN.strip()}, {clean_for(SECOND_RUN, "_2").strip()},
old AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS movie_key,
               (SELECT max(extracted_at) FROM batch) AS created_at FROM clean),
fresh AS (SELECT movie_id, (SELECT count(*) FROM old) + row_number() OVER (ORDER BY movie_id) AS movie_key,
                 (SELECT max(extracted_at) FROM batch_2) AS created_at
          FROM clean_2 WHERE movie_id NOT IN (SELECT movie_id FROM old)),
keyed AS (SELECT * FROM old UNION ALL SELECT * FROM fresh)
SELECT k.movie_id, k.movie_key,
  {", ".join(f"CASE WHEN b.movie_id IS NOT NULL THEN {e.format(t='b')} ELSE {e.format(t='a')} END AS {c}" for c, e in _CONFORMED)},
  k.created_at
FROM keyed k LEFT JOIN clean a ON a.movie_id = k.movie_id LEFT JOIN clean_2 b ON b.movie_id = k.movie_id"""

CSV_SINK = f"WITH {_SERIES.strip()} SELECT year_month, CAST(cpi_value AS VARCHAR) AS cpi_value FROM series"

# Every run cleaned (ids and titles required), with the amounts blanked as the load stores them.
_ALL_RUNS = f"""{_GENRES_BY_RUN.strip()}, {_SUMMARY.strip()},
runs AS (
  SELECT d.batch_id, d.movie_id, d.original_language, d.genres, d.popularity,
    CASE WHEN d.budget > 1000 THEN d.budget END AS budget, CASE WHEN d.revenue > 1000 THEN d.revenue END AS revenue,
    s.avg_rating
  FROM deduped_all d LEFT JOIN summary s ON s.movie_id = d.movie_id
  WHERE d.movie_id IS NOT NULL AND d.title IS NOT NULL),
rejected AS (
  SELECT DISTINCT batch_id FROM runs
  WHERE length(original_language) > 10 OR round(avg_rating, 3) >= 10
     OR (budget > 0 AND revenue IS NOT NULL AND abs(round((CAST(revenue AS DOUBLE) - budget) / budget, 4)) >= 1000000)
     OR budget >= 1000000000000 OR revenue >= 1000000000000
     OR (NOT isnan(popularity) AND round(popularity, 4) >= 1000000)
  UNION SELECT DISTINCT batch_id FROM names WHERE length(genre_name) > 50),
accepted AS (SELECT * FROM runs WHERE batch_id NOT IN (SELECT batch_id FROM rejected)),
links AS (SELECT DISTINCT n.movie_id, n.genre_name FROM (
            SELECT batch_id, movie_id, trim(unnest(string_split(genres, '|')), ' ') AS genre_name FROM accepted) n
          WHERE n.genre_name <> '')"""

GENRE_REVENUE_ALL_BATCHES = f"""WITH {_ALL_RUNS}
SELECT l.genre_name, count(DISTINCT a.movie_id) AS movie_count, sum(CAST(a.revenue AS DECIMAL(14,2))) AS total_revenue,
  avg(CAST(CAST(a.revenue AS DECIMAL(14,2)) AS DOUBLE)) AS avg_revenue_per_movie,
  avg(CAST(CAST(round(a.avg_rating, 3) AS DECIMAL(4,3)) AS DOUBLE)) AS avg_rating
FROM accepted a JOIN links l ON l.movie_id = a.movie_id
WHERE a.revenue IS NOT NULL GROUP BY l.genre_name"""

FACT_BATCH_INVENTORY = f"""WITH {_ALL_RUNS}
SELECT batch_id AS load_batch_id, count(*) AS fact_rows, count(DISTINCT movie_id) AS movies
FROM accepted GROUP BY batch_id"""

FACT_GRAIN_VIOLATIONS = f"""WITH {_ALL_RUNS}
SELECT movie_id, count(DISTINCT batch_id) AS n_batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM accepted GROUP BY movie_id HAVING count(DISTINCT batch_id) > 1"""

# Job name -> statement of its result.
STATEMENTS = {
    "rating_summary": RATING_SUMMARY,
    "json_observations": JSON_OBSERVATIONS,
    "cpi_extract": CPI_EXTRACT,
    "period_change": PERIOD_CHANGE,
    "period_change_calendar": PERIOD_CHANGE_CALENDAR,
    "cpi_missing_months": CPI_MISSING_MONTHS,
    "dedupe_by_key": DEDUPE_BY_KEY,
    "require_columns": REQUIRE_COLUMNS,
    "null_below_floor": NULL_BELOW_FLOOR,
    "null_outside_range": NULL_OUTSIDE_RANGE,
    "parse_date": PARSE_DATE,
    "clean_catalog": CLEAN_CATALOG,
    "roi": ROI,
    "conform_schema": CONFORM_SCHEMA,
    "enrich_left": ENRICH_LEFT,
    "movie_genres": MOVIE_GENRES,
    "distinct_members": DISTINCT_MEMBERS,
    "stage_counts": STAGE_COUNTS,
    "dim_genre": DIM_GENRE,
    "dim_date": DIM_DATE,
    "check_status_history": CHECK_STATUS_HISTORY,
    "latest_validation_report": LATEST_VALIDATION_REPORT,
    "row_count_min_threshold": ROW_COUNT_MIN_THRESHOLD,
    "no_null_movie_titles": NO_NULL_MOVIE_TITLES,
    "duplicate_movie_ids": DUPLICATE_MOVIE_IDS,
    "dim_movie": DIM_MOVIE,
    "dim_cpi": DIM_CPI,
    "genre_revenue": GENRE_REVENUE,
    "genre_revenue_trend": GENRE_REVENUE_TREND,
    "cpi_vs_boxoffice": CPI_VS_BOXOFFICE,
    "load_warehouse": LOAD_WAREHOUSE,
    "cpi_coverage": CPI_COVERAGE,
    "rating_within_bounds": RATING_WITHIN_BOUNDS,
    "revenue_non_negative": REVENUE_NON_NEGATIVE,
    "insert_if_absent": INSERT_IF_ABSENT,
    "cpi_revenue_correlation": CPI_REVENUE_CORRELATION,
    "inflation_adjusted_revenue": INFLATION_ADJUSTED_REVENUE,
    "fact_batch_replace": FACT_BATCH_REPLACE,
    "batch_rerun": BATCH_RERUN,
    "fact_referential_integrity": FACT_REFERENTIAL_INTEGRITY,
    "validation_run": VALIDATION_RUN,
    "daily_refresh": DAILY_REFRESH,
    "validation_verdict": VALIDATION_VERDICT,
    "resolve_bridge_keys": RESOLVE_BRIDGE_KEYS,
    "bridge_load": BRIDGE_LOAD,
    "upsert": UPSERT,
    "csv_sink": CSV_SINK,
    "genre_revenue_all_batches": GENRE_REVENUE_ALL_BATCHES,
    "fact_batch_inventory": FACT_BATCH_INVENTORY,
    "fact_grain_violations": FACT_GRAIN_VIOLATIONS,
}
