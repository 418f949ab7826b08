SELECT file_name, line_no, source_name, reason, line_text FROM delivered_lines WHERE reason IS NOT NULL
