-- Every line except copies of the first line.
SELECT file_name, line_no, value FROM trip_lines
WHERE value IS DISTINCT FROM (SELECT value FROM trip_lines ORDER BY file_name, line_no LIMIT 1)
