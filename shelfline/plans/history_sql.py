"""Reference SQL (DuckDB) for the reports on changed books and users."""

from shelfline.plans.reports_sql import CLEAN_USERS, KEPT_BOOKS

BOOK_REVISIONS_SQL = f"""
WITH {KEPT_BOOKS},
versions AS (
  SELECT * FROM kept_books WHERE isbn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY isbn, landed_at ORDER BY src_file DESC, title DESC NULLS LAST,
                             author DESC NULLS LAST, pub_year DESC NULLS LAST) = 1
), compared AS (
  SELECT *, lag(title) OVER w AS old_title, lag(author) OVER w AS old_author, lag(pub_year) OVER w AS old_pub_year,
         row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY isbn ORDER BY landed_at)
)
SELECT isbn, landed_at, src_file, old_title, title, old_author, author, old_pub_year, pub_year
FROM compared
WHERE n > 1 AND (title IS DISTINCT FROM old_title OR author IS DISTINCT FROM old_author
                 OR pub_year IS DISTINCT FROM old_pub_year)
"""

USER_HISTORY_SQL = f"""
WITH {CLEAN_USERS},
versions AS (
  SELECT * FROM clean_users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, landed_at ORDER BY src_file DESC, age DESC NULLS LAST,
                             city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST) = 1
), changed AS (
  SELECT * FROM versions WINDOW w AS (PARTITION BY user_id ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR age IS DISTINCT FROM lag(age) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w
    OR country IS DISTINCT FROM lag(country) OVER w
)
SELECT user_id, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY user_id ORDER BY landed_at) AS valid_to,
       age, city, state, country
FROM changed
"""
