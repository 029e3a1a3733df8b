"""Reference SQL (DuckDB) for the stream jobs whose final output SQL can state."""

from shelfline.plans.reports_sql import _STRICT, KEPT_BOOKS

RATINGS_STREAM_CLEAN_SQL = f"""
WITH {KEPT_BOOKS},
first_book AS (SELECT isbn, min(landed_at) AS book_landed FROM kept_books WHERE isbn IS NOT NULL GROUP BY isbn)
SELECT r.isbn, {_STRICT.format('r.user_id')} AS user_id, {_STRICT.format('r.rating')} AS rating, r.landed_at
FROM rating_rows r
WHERE EXISTS (SELECT 1 FROM first_book b WHERE b.isbn = r.isbn AND b.book_landed <= r.landed_at)
"""

RELEASED_RATINGS_SQL = f"""
WITH {KEPT_BOOKS},
first_book AS (SELECT isbn, min(landed_at) AS book_landed FROM kept_books WHERE isbn IS NOT NULL GROUP BY isbn)
SELECT r.isbn, {_STRICT.format('r.user_id')} AS user_id, {_STRICT.format('r.rating')} AS rating, r.landed_at,
       b.book_landed AS released_at
FROM rating_rows r JOIN first_book b ON b.isbn = r.isbn AND b.book_landed > r.landed_at
"""

DAILY_RATING_INTAKE_SQL = """
WITH d AS (
  SELECT try_strptime(split_part(src_file, '/', 3), '%Y-%m-%d')::DATE AS batch_day, src_file, landed_at
  FROM rating_rows
), flagged AS (
  SELECT *, coalesce(landed_at >= CAST(batch_day AS TIMESTAMP) + INTERVAL 48 HOUR, false) AS late FROM d
)
SELECT batch_day, count(DISTINCT (src_file, landed_at)) AS deliveries,
       count(*) FILTER (WHERE NOT late) AS on_time_rows,
       count(*) FILTER (WHERE late) AS late_rows
FROM flagged GROUP BY batch_day
"""

LATE_RATING_DELIVERIES_SQL = """
WITH d AS (
  SELECT src_file, landed_at,
         coalesce(landed_at >= CAST(try_strptime(split_part(src_file, '/', 3), '%Y-%m-%d')::DATE AS TIMESTAMP)
                  + INTERVAL 48 HOUR, false) AS late
  FROM rating_rows
)
SELECT src_file, landed_at, count(*) AS late_rows FROM d WHERE late GROUP BY src_file, landed_at
"""
