-- uses: listed_files
SELECT file_name, links FROM listed_files
