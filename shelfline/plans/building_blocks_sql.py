"""Reference SQL (DuckDB) for the single-operator jobs."""

from shelfline.plans.reports_sql import _LENIENT, CLEAN_RATINGS, KEPT_BOOKS
from shelfline.sources.zones_sql import _ZONE

_BOOK_COLS = "isbn, title, author, pub_year, publisher, image_url_s, image_url_m, image_url_l"

CSV_GZIP_SINK_SQL = "SELECT * FROM book_rows"

PROCESSED_RESCAN_SQL = f"WITH {KEPT_BOOKS} SELECT {_BOOK_COLS} FROM kept_books"

STAGING_BULK_LOAD_SQL = f"WITH {KEPT_BOOKS}, {CLEAN_RATINGS} SELECT user_id, isbn, rating FROM clean_ratings"

ZONE_MANIFEST_SQL = f"WITH {_ZONE.format(zone='landing')} SELECT name, file, length FROM landing"

MANIFEST_ALLOWLIST_SQL = f"""WITH {_ZONE.format(zone='landing')}
SELECT name, file, length FROM landing WHERE name IN (SELECT file_name FROM dataset_specs)"""

DATASETS_PRESENT_SQL = f"""WITH {_ZONE.format(zone='landing')}
SELECT name FROM landing INTERSECT SELECT file_name FROM dataset_specs"""

ZONE_PROMOTE_SQL = f"""WITH {_ZONE.format(zone='landing')}
SELECT 'working/' || below AS path, length FROM landing WHERE name IN (SELECT file_name FROM dataset_specs)"""

CAST_YEAR_INT_SQL = f"SELECT isbn, pub_year, {_LENIENT.format('pub_year')} AS year FROM book_rows"

FILTER_YEAR_NONZERO_SQL = f"""SELECT isbn, {_LENIENT.format('pub_year')} AS pub_year FROM book_rows
WHERE {_LENIENT.format('pub_year')} <> 0"""

FILTER_YEAR_BEFORE_SQL = f"""SELECT isbn, {_LENIENT.format('pub_year')} AS pub_year FROM book_rows
WHERE {_LENIENT.format('pub_year')} < 2006"""

REPLACE_PUBLISHER_SQL = "SELECT isbn, publisher, replace(publisher, 'N/A', 'other') AS replaced FROM book_rows"

CAST_AGE_INT_SQL = f"SELECT user_id, age, {_LENIENT.format('age')} AS age_int FROM user_rows"

NULL_AGE_OUTLIERS_SQL = f"""SELECT user_id,
  CASE WHEN {_LENIENT.format('age')} BETWEEN 5 AND 90 THEN {_LENIENT.format('age')} END AS age FROM user_rows"""

SPLIT_LOCATION_SQL = """
SELECT user_id, location, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS part
FROM (SELECT user_id, location, string_split(location, ',') AS p FROM user_rows WHERE location IS NOT NULL)
"""

LOCATION_PARTS_SQL = """
SELECT user_id, location, p[1] AS city, p[2] AS state, p[3] AS country
FROM (SELECT user_id, location, string_split(location, ',') AS p FROM user_rows)
"""

DROP_LOCATION_SQL = "SELECT user_id, age, src_file, landed_at FROM user_rows"

PROJECT_RATINGS_SQL = "SELECT isbn, user_id, rating FROM rating_rows"

RATINGS_SEMI_JOIN_SQL = f"""WITH {KEPT_BOOKS}
SELECT * FROM rating_rows WHERE isbn IN (SELECT isbn FROM kept_books WHERE isbn IS NOT NULL)"""

DISTINCT_ISBN_SQL = f"WITH {KEPT_BOOKS} SELECT DISTINCT isbn FROM kept_books WHERE isbn IS NOT NULL"

DELETE_MATCHING_KEYS_SQL = f"""WITH {KEPT_BOOKS}
SELECT * FROM wh_books t WHERE NOT EXISTS (SELECT 1 FROM kept_books s WHERE s.isbn = t.isbn)"""

INSERT_SELECT_APPEND_SQL = f"""WITH {KEPT_BOOKS}
SELECT * FROM wh_books UNION ALL SELECT {_BOOK_COLS} FROM kept_books"""

STAGING_RESET_SQL = "SELECT * FROM (VALUES ('books', 0), ('users', 0), ('ratings', 0)) AS t(table_name, row_count)"

WAREHOUSE_CREATE_SQL = """
SELECT 'books' AS table_name, count(*) AS row_count FROM wh_books
UNION ALL SELECT 'users', count(*) FROM wh_users
UNION ALL SELECT 'ratings', 0
"""
