SELECT table_name, line_id, delivered_on, line, len(f)::INTEGER AS n_fields,
       if(width_ok, 'bad_number', 'field_count') AS reason
FROM all_fields
WHERE len(f) > 0 AND NOT is_valid
