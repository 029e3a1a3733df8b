"""Reference SQL (DuckDB) for the quarantine reports."""

from shelfline.plans.reports_sql import _LENIENT, _TRIM, KEPT_BOOKS

_STRICT_OK = r"regexp_matches(" + _TRIM + r", '^[+-]?[0-9]+$') AND try_cast(" + _TRIM + " AS INTEGER) IS NOT NULL"

REJECTED_BOOKS_SQL = f"""
SELECT * FROM (
  SELECT isbn, pub_year,
         CASE WHEN {_LENIENT.format('pub_year')} IS NULL THEN 'year_unreadable'
              WHEN {_LENIENT.format('pub_year')} = 0 THEN 'year_zero'
              WHEN {_LENIENT.format('pub_year')} >= 2006 THEN 'year_after_2005' END AS reason,
         src_file, landed_at
  FROM book_rows)
WHERE reason IS NOT NULL
"""

USER_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT user_id, location, age,
         CASE WHEN NOT coalesce({_STRICT_OK.format('user_id')}, false) THEN 'user_id_invalid'
              WHEN age IS NOT NULL AND {_TRIM.format('age')} <> ''
                   AND NOT regexp_matches({_TRIM.format('age')}, '^([+-]?[0-9]+)([.][0-9]*)?$') THEN 'age_unreadable'
              WHEN {_LENIENT.format('age')} NOT BETWEEN 5 AND 90 THEN 'age_out_of_range' END AS reason,
         src_file, landed_at
  FROM user_rows)
WHERE reason IS NOT NULL
"""

RATING_QUARANTINE_SQL = f"""
WITH {KEPT_BOOKS}
SELECT * FROM (
  SELECT user_id, isbn, rating,
         CASE WHEN isbn IS NULL THEN 'isbn_null'
              WHEN isbn NOT IN (SELECT isbn FROM kept_books WHERE isbn IS NOT NULL) THEN 'isbn_unknown'
              WHEN NOT coalesce({_STRICT_OK.format('user_id')}, false) THEN 'user_id_invalid'
              WHEN NOT coalesce({_STRICT_OK.format('rating')}, false) THEN 'rating_invalid'
              WHEN try_cast({_TRIM.format('rating')} AS INTEGER) NOT BETWEEN 0 AND 10 THEN 'rating_out_of_range'
         END AS reason,
         src_file, landed_at
  FROM rating_rows)
WHERE reason IS NOT NULL
"""
