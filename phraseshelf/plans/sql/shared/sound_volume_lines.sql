-- uses: checked_volume_lines
SELECT * FROM checked_volume_lines QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
