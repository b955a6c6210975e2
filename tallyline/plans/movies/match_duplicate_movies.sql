-- DuckDB's levenshtein counts bytes. Two different texts are one edit apart if their common start
-- and their common end together cover all but one code point of the longer.
WITH plain AS (
    SELECT movie_id,
           translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_split_to_array(lowered, '[\x00-\x2f\x3a-\x60\x7b-\x7f]') AS words,
           array_to_string(list_filter(words, lambda word: word <> 'the'), '') AS text,
           regexp_replace(text, '[^0-9]', '', 'g') AS digits
    FROM movie_titles
),
compared AS (
    SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, a.text AS x, b.text AS y,
           generate_series(1, least(length(x), length(y))) AS sizes,
           len(list_filter(sizes, lambda n: left(x, n) = left(y, n))) AS common_start,
           len(list_filter(sizes, lambda n: right(x, n) = right(y, n))) AS common_end
    FROM plain AS a JOIN plain AS b ON a.digits = b.digits AND a.movie_id < b.movie_id
    WHERE a.text <> '' AND b.text <> '' AND abs(length(a.text) - length(b.text)) <= 1
)
SELECT movie_id_a, movie_id_b, (x <> y)::INTEGER AS distance
FROM compared
WHERE common_start + common_end >= greatest(length(x), length(y)) - 1
