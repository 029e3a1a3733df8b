"""Reference SQL (DuckDB) for the exact reports, over the snapshot tables as views.

Each constant computes one report the straightforward way, for comparison with the
Spark plans in :mod:`shelfline.plans.reports`.
"""

# Shared definitions: trimmed text, the lenient year/age read and the strict int read.
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_LENIENT = r"try_cast(regexp_extract(" + _TRIM + r", '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)"
_STRICT = r"CASE WHEN regexp_matches(" + _TRIM + r", '^[+-]?[0-9]+$') THEN try_cast(" + _TRIM + " AS INTEGER) END"

KEPT_BOOKS = f"""
kept_books AS (
  SELECT isbn, title, author, {_LENIENT.format('pub_year')} AS pub_year,
         replace(publisher, 'N/A', 'other') AS publisher,
         image_url_s, image_url_m, image_url_l, src_file, landed_at
  FROM book_rows
  WHERE {_LENIENT.format('pub_year')} <> 0 AND {_LENIENT.format('pub_year')} < 2006
)"""

CLEAN_RATINGS = f"""
clean_ratings AS (
  SELECT isbn, {_STRICT.format('user_id')} AS user_id, {_STRICT.format('rating')} AS rating,
         src_file, landed_at
  FROM rating_rows WHERE isbn IN (SELECT isbn FROM kept_books WHERE isbn IS NOT NULL)
)"""

CLEAN_USERS = f"""
clean_users AS (
  SELECT {_STRICT.format('user_id')} AS user_id,
         CASE WHEN {_LENIENT.format('age')} BETWEEN 5 AND 90 THEN {_LENIENT.format('age')} END AS age,
         {_TRIM.format('string_split(location, \',\')[1]')} AS city,
         {_TRIM.format('string_split(location, \',\')[2]')} AS state,
         {_TRIM.format('string_split(location, \',\')[3]')} AS country,
         src_file, landed_at
  FROM user_rows
)"""

LATEST_USERS = """
latest_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY landed_at DESC, src_file DESC,
             age DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
             country DESC NULLS LAST) AS rn
    FROM clean_users WHERE user_id IS NOT NULL) WHERE rn = 1
)"""

LATEST_BOOKS = """
latest_books AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY landed_at DESC, src_file DESC,
             title DESC NULLS LAST, author DESC NULLS LAST, pub_year DESC NULLS LAST,
             publisher DESC NULLS LAST, image_url_s DESC NULLS LAST,
             image_url_m DESC NULLS LAST, image_url_l DESC NULLS LAST) AS rn
    FROM kept_books WHERE isbn IS NOT NULL) WHERE rn = 1
)"""

BOOK_RATING_SUMMARY_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}
SELECT isbn, count(*) AS ratings,
       count(*) FILTER (WHERE rating = 0) AS implicit,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS explicit,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS mean_explicit
FROM clean_ratings GROUP BY isbn
"""

TOP_RATED_BOOKS_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}, {LATEST_BOOKS},
counted AS (
  SELECT isbn, count(*) AS explicit_ratings, avg(rating) AS mean_rating
  FROM clean_ratings WHERE rating BETWEEN 1 AND 10 GROUP BY isbn
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY explicit_ratings DESC, isbn ASC) AS INTEGER) AS book_rank, *
  FROM counted
)
SELECT r.book_rank, r.isbn, r.explicit_ratings, r.mean_rating, l.title
FROM ranked r LEFT JOIN latest_books l ON r.isbn = l.isbn
WHERE r.book_rank <= 20
"""

COUNTRY_RATING_SUMMARY_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}, {CLEAN_USERS}, {LATEST_USERS},
rated AS (
  SELECT r.user_id, r.rating,
         nullif(lower({_TRIM.format('u.country')}), '') AS country
  FROM clean_ratings r LEFT JOIN latest_users u ON r.user_id = u.user_id
)
SELECT country, count(DISTINCT user_id) AS raters, count(*) AS ratings,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS mean_explicit
FROM rated GROUP BY country
"""

HEAVY_RATERS_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}
SELECT user_id, count(*) / (SELECT count(*) FROM clean_ratings) AS share
FROM clean_ratings WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean_ratings)
"""

LATEST_BOOKS_SQL = f"""
WITH {KEPT_BOOKS}, {LATEST_BOOKS}
SELECT isbn, title, author, pub_year, publisher, image_url_s, image_url_m, image_url_l,
       src_file, landed_at FROM latest_books
"""

LATEST_USERS_SQL = f"""
WITH {CLEAN_USERS}, {LATEST_USERS}
SELECT user_id, age, city, state, country, src_file, landed_at FROM latest_users
"""

DELIVERY_REPORT_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS},
b AS (SELECT src_file, landed_at, count(*) AS rows_in,
             count(*) FILTER (WHERE {_LENIENT.format('pub_year')} <> 0
                              AND {_LENIENT.format('pub_year')} < 2006) AS rows_out
      FROM book_rows GROUP BY ALL),
u AS (SELECT src_file, landed_at, count(*) AS rows_in, count(*) AS rows_out FROM user_rows GROUP BY ALL),
r_in AS (SELECT src_file, landed_at, count(*) AS rows_in FROM rating_rows GROUP BY ALL),
r_out AS (SELECT src_file, landed_at, count(*) AS rows_out FROM clean_ratings GROUP BY ALL)
SELECT 'books' AS dataset, src_file, landed_at, rows_in, rows_out FROM b
UNION ALL SELECT 'users', src_file, landed_at, rows_in, rows_out FROM u
UNION ALL SELECT 'ratings', i.src_file, i.landed_at, i.rows_in, coalesce(o.rows_out, 0)
FROM r_in i LEFT JOIN r_out o ON i.src_file = o.src_file AND i.landed_at = o.landed_at
"""

RESENT_FILES_SQL = """
SELECT * FROM (
  SELECT 'books' AS dataset, src_file, count(DISTINCT landed_at) AS arrivals,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM book_rows GROUP BY src_file
  UNION ALL
  SELECT 'users', src_file, count(DISTINCT landed_at), min(landed_at), max(landed_at)
  FROM user_rows GROUP BY src_file
  UNION ALL
  SELECT 'ratings', src_file, count(DISTINCT landed_at), min(landed_at), max(landed_at)
  FROM rating_rows GROUP BY src_file)
WHERE arrivals >= 2
"""

DUPLICATE_RATING_LINES_SQL = """
SELECT user_id, isbn, rating, src_file, landed_at, count(*) AS copies
FROM rating_rows GROUP BY ALL HAVING count(*) > 1
"""

FIRST_ARRIVAL_RATINGS_SQL = """
SELECT r.user_id, r.isbn, r.rating, r.src_file, r.landed_at
FROM rating_rows r
JOIN (SELECT src_file, min(landed_at) AS first FROM rating_rows GROUP BY src_file) f
  ON r.src_file = f.src_file AND r.landed_at = f.first
"""

_NORMAL = r"""CASE WHEN length(upper(regexp_replace({0}, '[\s-]', '', 'g'))) < 10
     THEN lpad(upper(regexp_replace({0}, '[\s-]', '', 'g')), 10, '0')
     ELSE upper(regexp_replace({0}, '[\s-]', '', 'g')) END"""

ISBN_NEAR_MISSES_SQL = f"""
WITH {KEPT_BOOKS},
books AS (SELECT DISTINCT isbn FROM kept_books WHERE isbn IS NOT NULL),
misses AS (SELECT isbn AS raw_isbn, count(*) AS ratings FROM rating_rows
           WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM books) GROUP BY isbn)
SELECT m.raw_isbn, b.isbn AS book_isbn, m.ratings
FROM misses m JOIN books b ON {_NORMAL.format('m.raw_isbn')} = {_NORMAL.format('b.isbn')}
"""

UNKNOWN_RATERS_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}, {CLEAN_USERS}
SELECT user_id, count(*) AS ratings FROM clean_ratings
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM clean_users WHERE user_id IS NOT NULL)
  AND CAST(user_id AS BIGINT) NOT IN (SELECT user_id FROM wh_users WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

WAREHOUSE_ORPHAN_RATINGS_SQL = """
SELECT * FROM (
  SELECT user_id, isbn, rating,
         isbn IS NULL OR isbn NOT IN (SELECT isbn FROM wh_books WHERE isbn IS NOT NULL) AS no_book,
         user_id IS NULL OR user_id NOT IN (SELECT user_id FROM wh_users WHERE user_id IS NOT NULL) AS no_user
  FROM wh_ratings)
WHERE no_book OR no_user
"""

PRIMARY_KEY_AUDIT_SQL = """
SELECT 'books' AS table_name, isbn AS key_value, count(*) AS row_count FROM wh_books
GROUP BY isbn HAVING isbn IS NULL OR count(*) > 1
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), count(*) FROM wh_users
GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'ratings', CAST(user_id AS VARCHAR), count(*) FROM wh_ratings
GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
"""

STAGING_KEY_AUDIT_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}, {CLEAN_USERS}
SELECT 'books' AS dataset, isbn AS key_value, count(*) AS row_count FROM kept_books
GROUP BY isbn HAVING isbn IS NULL OR count(*) > 1
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), count(*) FROM clean_users
GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'ratings', CAST(user_id AS VARCHAR), count(*) FROM clean_ratings
GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
"""

RATINGS_AGAINST_WAREHOUSE_BOOKS_SQL = f"""
WITH {KEPT_BOOKS},
merged AS (SELECT isbn FROM wh_books WHERE isbn IS NOT NULL
           UNION SELECT isbn FROM kept_books WHERE isbn IS NOT NULL)
SELECT isbn, {_STRICT.format('user_id')} AS user_id, {_STRICT.format('rating')} AS rating
FROM rating_rows WHERE isbn IN (SELECT isbn FROM merged)
"""

PUBLISHER_RATING_SUMMARY_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}, {LATEST_BOOKS}
SELECT l.publisher, count(DISTINCT r.isbn) AS rated_books, count(*) AS ratings,
       count(*) FILTER (WHERE r.rating BETWEEN 1 AND 10) AS explicit,
       avg(r.rating) FILTER (WHERE r.rating BETWEEN 1 AND 10) AS mean_explicit
FROM clean_ratings r LEFT JOIN latest_books l ON r.isbn = l.isbn
GROUP BY l.publisher
"""

RATER_HISTORY_SQL = f"""
WITH {KEPT_BOOKS}, {CLEAN_RATINGS}
SELECT user_id, try_strptime(split_part(src_file, '/', 3), '%Y-%m-%d')::DATE AS batch_day,
       count(*) AS ratings, count(*) FILTER (WHERE rating = 0) / count(*) AS implicit_share
FROM clean_ratings WHERE user_id IS NOT NULL GROUP BY ALL
"""
