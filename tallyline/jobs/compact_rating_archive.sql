SELECT line_id, delivered_on, line
FROM rating_lines
WHERE delivered_on >= (SELECT max(delivered_on) - 365 FROM rating_lines)
