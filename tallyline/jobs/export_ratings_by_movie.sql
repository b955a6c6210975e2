SELECT line_id, row_number() OVER (ORDER BY movie_id, user_id, line_id) AS line_no,
       concat(movie_id, chr(9), user_id, ',', rating) AS export_line
FROM ratings
