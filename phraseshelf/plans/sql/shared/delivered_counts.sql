-- uses: delivered_lines
SELECT delivery_id, phrase, pub_year, match_count, volume_count
FROM delivered_lines
WHERE phrase <> '' AND pub_year IS NOT NULL AND match_count IS NOT NULL AND volume_count IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY phrase, pub_year ORDER BY delivery_id DESC, file_name DESC, line_no DESC) = 1
