-- The lines of the four inputs, split, checked and typed. Every other .sql file builds on these.
-- In the *_fields tables, f holds a line's fields, t the trimmed ones and i those read as integers.
WITH movie_fields AS (
    SELECT *,
           list_filter(string_split(coalesce(line, ''), '::'), lambda x: x <> '') AS f,
           [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f] AS t,
           [TRY_CAST(regexp_extract(x, '^[+-]?[0-9]+$') AS INTEGER) FOR x IN t] AS i,
           len(f) = 3 AS width_ok,
           width_ok AND i[1] IS NOT NULL AS is_valid
    FROM movie_lines
),
movies AS (
    SELECT line_id, delivered_on, t[1] AS movie_id, f[2] AS title,
           list_filter(string_split(f[3], '|'), lambda x: x <> '') AS genres
    FROM movie_fields
    WHERE is_valid
),
movie_titles AS (
    SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id
),
movie_genres AS (
    SELECT movie_id, genre, min(title) AS title
    FROM (SELECT movie_id, title, unnest(genres) AS genre FROM movies)
    GROUP BY movie_id, genre
),

rating_fields AS (
    SELECT *,
           list_filter(string_split(coalesce(line, ''), '::'), lambda x: x <> '') AS f,
           [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f] AS t,
           [TRY_CAST(regexp_extract(x, '^[+-]?[0-9]+$') AS INTEGER) FOR x IN t] AS i,
           len(f) = 4 AS width_ok,
           width_ok AND i[1] IS NOT NULL AND (i[3] IS NOT NULL OR t[3] = '') AS is_valid
    FROM rating_lines
),
ratings AS (
    SELECT line_id, delivered_on, line, i[1] AS user_id, t[2] AS movie_id, i[3] AS rating,
           f[4] AS extra,
           make_timestamp(TRY_CAST(regexp_extract(t[4], '^[0-9]{1,10}$') AS BIGINT) * 1000000)
               AS rated_at
    FROM rating_fields
    WHERE is_valid
),
given_ratings AS (
    SELECT * FROM ratings WHERE rating IS NOT NULL
),

-- Both readings of the trip log: the strict one drops all zero-length pieces, the loose one
-- only those at the end.
trip_pieces AS (
    SELECT *, true AS is_strict,
           list_filter(string_split(coalesce(line, ''), ','), lambda x: x <> '') AS f
    FROM trip_lines
    UNION ALL
    SELECT *, false, string_split(rtrim(line, ','), ',') FROM trip_lines
),
trip_readings AS (
    SELECT *,
           [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f] AS t,
           [TRY_CAST(regexp_extract(x, '^[+-]?[0-9]+$') AS INTEGER) FOR x IN t] AS i,
           len(f) = 4 OR (len(f) > 4 AND NOT is_strict) AS width_ok,
           width_ok AND i[3] IS NOT NULL AND i[4] IS NOT NULL AS is_valid,
           [TRY_CAST(x AS INTEGER) FOR x IN string_split(
               regexp_extract(f[2], '^[ \t]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})($|[^0-9])', 1), '/'
           )] AS written
    FROM trip_pieces
),
trip_fields AS (
    SELECT * FROM trip_readings WHERE is_strict
),
typed_trips AS (
    SELECT is_strict, line_id, delivered_on, f[1] AS base, f[2] AS date_text, written,
           (make_date(written[3], 1, 1) + to_months(written[1] - 1))::DATE + (written[2] - 1)
               AS trip_date,
           coalesce(
               ['SUN', 'MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT'][dayofweek(trip_date) + 1], '0'
           ) AS weekday,
           i[3] AS active_vehicles, i[4] AS trips
    FROM trip_readings
    WHERE is_valid
),
trip_log AS (
    SELECT * FROM typed_trips WHERE is_strict
),
trip_days AS (
    SELECT *, count(*) OVER (PARTITION BY base, trip_date) AS n_lines
    FROM trip_log
    WHERE trip_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY base, trip_date ORDER BY line_id DESC) = 1
),

video_fields AS (
    SELECT *,
           list_filter(string_split(coalesce(line, ''), '|'), lambda x: x <> '') AS f,
           [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f] AS t,
           regexp_extract(t[-1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS number,
           TRY_CAST(number AS DOUBLE) AS rating,
           [TRY_CAST(regexp_extract(x, '^[0-9]{1,10}$') AS BIGINT) FOR x IN t] AS counts,
           len(f) BETWEEN 4 AND 10 AS width_ok,
           width_ok AND coalesce(isfinite(rating), false) AS is_valid
    FROM video_lines
),
videos AS (
    SELECT line_id, delivered_on, t[1] AS video_id, t[2] AS uploader, t[4] AS category,
           if(len(f) >= 7, counts[5], NULL) AS seconds,
           if(len(f) >= 7, counts[6], NULL) AS views,
           t[7:-2] AS related, rating
    FROM video_fields
    WHERE is_valid
),
current_videos AS (
    SELECT * FROM videos QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY line_id DESC) = 1
),

all_fields AS (
    SELECT 'movie_lines' AS table_name, * FROM movie_fields
    UNION ALL BY NAME SELECT 'rating_lines' AS table_name, * FROM rating_fields
    UNION ALL BY NAME SELECT 'trip_lines' AS table_name, * FROM trip_fields
    UNION ALL BY NAME SELECT 'video_lines' AS table_name, * FROM video_fields
)
