"""Reference SQL (DuckDB) for ordered delivery upserts, computed per key as "rows of
the last delivery holding the key" with window functions."""

from shelfline.plans.reports_sql import CLEAN_RATINGS, CLEAN_USERS, KEPT_BOOKS, _STRICT


def _ordered(target: str, staged: str, key: str, cols: str, order: str) -> str:
    return f"""
last_delivery AS (
  SELECT * FROM (SELECT DISTINCT {key}, {order.replace(' DESC', '')} FROM {staged} WHERE {key} IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1
)
SELECT {cols} FROM {target} t
WHERE t.{key} IS NULL OR t.{key} NOT IN (SELECT {key} FROM {staged} WHERE {key} IS NOT NULL)
UNION ALL
SELECT {', '.join('s.' + c.strip() for c in cols.split(','))} FROM {staged} s
JOIN last_delivery l USING ({key}, {order.replace(' DESC', '')})
UNION ALL
SELECT {cols} FROM {staged} WHERE {key} IS NULL
"""


_BOOK_COLS = "isbn, title, author, pub_year, publisher, image_url_s, image_url_m, image_url_l"
_USER_COLS = "user_id, age, city, state, country"
_RATING_COLS = "user_id, isbn, rating"
_ARRIVAL = "landed_at DESC, src_file DESC"
_BATCH_DAY = "batch_day DESC, landed_at DESC, src_file DESC"

_USERS_STAGED = f"""{CLEAN_USERS},
staged_users AS (SELECT CAST(user_id AS BIGINT) AS user_id, age, city, state, country, src_file, landed_at,
                        try_cast(split_part(src_file, '/', 3) AS DATE) AS batch_day FROM clean_users)"""
_RATINGS_STAGED = f"""{KEPT_BOOKS}, {CLEAN_RATINGS},
staged_ratings AS (SELECT CAST(user_id AS BIGINT) AS user_id, isbn, rating, src_file, landed_at,
                          try_cast(split_part(src_file, '/', 3) AS DATE) AS batch_day FROM clean_ratings)"""

BOOKS_STREAM_UPSERT_SQL = f"WITH {KEPT_BOOKS}, " + _ordered("wh_books", "kept_books", "isbn", _BOOK_COLS, _ARRIVAL)
USERS_STREAM_UPSERT_SQL = f"WITH {_USERS_STAGED}, " + _ordered("wh_users", "staged_users", "user_id", _USER_COLS, _ARRIVAL)
RATINGS_STREAM_UPSERT_SQL = f"WITH {_RATINGS_STAGED}, " + _ordered(
    "wh_ratings", "staged_ratings", "user_id", _RATING_COLS, _ARRIVAL)
USERS_UPSERT_BY_BATCH_DAY_SQL = f"WITH {_USERS_STAGED}, " + _ordered(
    "wh_users", "staged_users", "user_id", _USER_COLS, _BATCH_DAY)
RATINGS_UPSERT_BY_BATCH_DAY_SQL = f"WITH {_RATINGS_STAGED}, " + _ordered(
    "wh_ratings", "staged_ratings", "user_id", _RATING_COLS, _BATCH_DAY)

REPLAY_DELIVERIES_SQL = f"""WITH {KEPT_BOOKS},
present AS (
  SELECT isbn, min(landed_at) AS present_from FROM kept_books WHERE isbn IS NOT NULL
    AND isbn NOT IN (SELECT isbn FROM wh_books WHERE isbn IS NOT NULL) GROUP BY isbn
  UNION ALL
  SELECT DISTINCT isbn, NULL FROM wh_books WHERE isbn IS NOT NULL
),
staged_ratings AS (
  SELECT CAST({_STRICT.format('r.user_id')} AS BIGINT) AS user_id, r.isbn,
         {_STRICT.format('r.rating')} AS rating, r.src_file, r.landed_at
  FROM rating_rows r
  WHERE EXISTS (SELECT 1 FROM present p WHERE p.isbn = r.isbn
                AND (p.present_from IS NULL OR p.present_from <= r.landed_at))
), """ + _ordered("wh_ratings", "staged_ratings", "user_id", _RATING_COLS, _ARRIVAL)
