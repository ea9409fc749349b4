SELECT line_id, file_key, reason, line
FROM parsed_lines
WHERE reason <> 'blank'
