"""Reference SQL (DuckDB) for the upserts and warehouse loads.

Each upsert is delete-then-insert of the cleaned batch into the matching ``wh_*``
table: target rows with no staged row of equal key, plus all staged rows.
"""

from shelfline.plans.reports_sql import CLEAN_RATINGS, CLEAN_USERS, KEPT_BOOKS

UPSERT_BOOKS_SQL = f"""
WITH {KEPT_BOOKS}
SELECT * FROM wh_books t
WHERE NOT EXISTS (SELECT 1 FROM kept_books s WHERE s.isbn = t.isbn)
UNION ALL
SELECT isbn, title, author, pub_year, publisher, image_url_s, image_url_m, image_url_l FROM kept_books
"""

UPSERT_USERS_SQL = f"""
WITH {CLEAN_USERS}
SELECT * FROM wh_users t
WHERE NOT EXISTS (SELECT 1 FROM clean_users s WHERE s.user_id = t.user_id)
UNION ALL
SELECT CAST(user_id AS BIGINT), age, city, state, country FROM clean_users
"""

UPSERT_RATINGS_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}
SELECT * FROM wh_ratings t
WHERE NOT EXISTS (SELECT 1 FROM clean_ratings s WHERE s.user_id = t.user_id)
UNION ALL
SELECT CAST(user_id AS BIGINT), isbn, rating FROM clean_ratings
"""

UPSERT_RATINGS_BY_PAIR_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}
SELECT * FROM wh_ratings t
WHERE NOT EXISTS (SELECT 1 FROM clean_ratings s WHERE s.user_id = t.user_id AND s.isbn = t.isbn)
UNION ALL
SELECT CAST(user_id AS BIGINT), isbn, rating FROM clean_ratings
"""

_COUNTS = """
SELECT 'books' AS table_name, count(*) AS row_count FROM ({books})
UNION ALL SELECT 'users', count(*) FROM ({users})
UNION ALL SELECT 'ratings', count(*) FROM ({ratings})
"""

WAREHOUSE_SETUP_SQL = _COUNTS.format(books="SELECT * FROM wh_books", users="SELECT * FROM wh_users",
                                     ratings="SELECT * FROM wh_ratings")

STAGING_LOAD_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}, {CLEAN_USERS}
""" + _COUNTS.format(books="SELECT * FROM kept_books", users="SELECT * FROM clean_users",
                     ratings="SELECT * FROM clean_ratings")

WAREHOUSE_RUN_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}, {CLEAN_USERS}
""" + _COUNTS.format(
    books="SELECT * FROM wh_books t WHERE NOT EXISTS (SELECT 1 FROM kept_books s WHERE s.isbn = t.isbn) "
    "UNION ALL SELECT isbn, title, author, pub_year, publisher, image_url_s, image_url_m, image_url_l FROM kept_books",
    users="SELECT * FROM wh_users t WHERE NOT EXISTS (SELECT 1 FROM clean_users s WHERE s.user_id = t.user_id) "
          "UNION ALL SELECT CAST(user_id AS BIGINT), age, city, state, country FROM clean_users",
    ratings="SELECT * FROM wh_ratings t WHERE NOT EXISTS (SELECT 1 FROM clean_ratings s WHERE s.user_id = t.user_id) "
            "UNION ALL SELECT CAST(user_id AS BIGINT), isbn, rating FROM clean_ratings")
