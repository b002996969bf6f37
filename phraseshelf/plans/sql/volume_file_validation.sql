-- uses: checked_volume_lines
SELECT file_name, line_no, reason FROM checked_volume_lines WHERE reason IS NOT NULL
