"""SQL (DuckDB dialect) that states what the jobs over several runs return, over the raw tables.

The test suite compares each statement with its job.
"""

from marquee.plans.statements import _CLEAN, FIRST_RUN

# The cleaning rules applied to every run by itself.
_CLEAN_RUNS = (_CLEAN.strip().replace(f"batch_id = {FIRST_RUN}", "batch_id IS NOT NULL")
               .replace("PARTITION BY movie_id", "PARTITION BY batch_id, movie_id")
               .replace("SELECT movie_id, title,", "SELECT batch_id, movie_id, title,"))

MOVIE_HISTORY = f"""WITH {_CLEAN_RUNS},
compared AS (
  SELECT *, row(title, release_date, runtime, budget, revenue, popularity, original_language, genres)::VARCHAR AS v FROM clean),
started AS (
  SELECT * FROM compared
  QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY movie_id ORDER BY batch_id))
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS version, title, release_date, runtime, budget, revenue, popularity,
  original_language, genres, batch_id AS valid_from, lead(batch_id) OVER w AS valid_to
FROM started WINDOW w AS (PARTITION BY movie_id ORDER BY batch_id)"""

RATINGS_KNOWN_AT_RUN = f"""WITH {_CLEAN_RUNS},
cutoffs AS (SELECT batch_id, min(extracted_at) AS cutoff FROM movies_metadata WHERE batch_id IS NOT NULL GROUP BY batch_id),
known AS (
  SELECT batch_id, movie_id, rating FROM ratings, cutoffs
  UNION ALL SELECT batch_id, movie_id, rating FROM rating_feed JOIN cutoffs ON arrived_at <= cutoff),
figures AS (SELECT batch_id, movie_id, avg(rating) AS avg_rating, count(rating) AS rating_count FROM known GROUP BY ALL)
SELECT batch_id, movie_id, avg_rating, rating_count FROM clean LEFT JOIN figures USING (batch_id, movie_id)"""

RATING_RESTATEMENTS = """WITH arrivals AS (
  SELECT DISTINCT CAST(rated_at AS DATE) AS rated_day, CAST(arrived_at AS DATE) AS as_of FROM rating_feed
  WHERE rated_at IS NOT NULL AND arrived_at IS NOT NULL),
events AS (
  SELECT CAST(rated_at AS DATE) AS rated_day, DATE '0001-01-01' AS arrived, rating FROM ratings
  UNION ALL SELECT CAST(rated_at AS DATE), CAST(arrived_at AS DATE), rating FROM rating_feed)
SELECT rated_day, as_of, count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS avg_rating
FROM arrivals JOIN events USING (rated_day) WHERE arrived <= as_of GROUP BY rated_day, as_of"""

DAILY_TOP_MOVIES = """WITH votes AS (
  SELECT movie_id, user_id, rating, rated_at FROM ratings UNION SELECT movie_id, user_id, rating, rated_at FROM rating_feed),
counts AS (
  SELECT CAST(rated_at AS DATE) AS day, movie_id, count(*) AS n_ratings FROM votes
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, n_ratings
FROM counts QUALIFY rank <= 10"""
