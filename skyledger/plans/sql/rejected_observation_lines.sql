SELECT file_name, line_no, line, outcome AS reason
FROM parsed_lines
WHERE outcome NOT IN ('loaded', 'outside_window')
