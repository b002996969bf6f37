-- uses: listed_files
WITH delivered AS (
    SELECT file_name, count(*) AS deliveries, max(delivery_id) AS last_delivery_id,
        arg_max(line_count, delivery_id) AS last_lines
    FROM (SELECT file_name, delivery_id, count(*) AS line_count FROM bigram_lines GROUP BY ALL)
    GROUP BY ALL
)
SELECT file_name,
    CASE WHEN deliveries IS NULL THEN 'missing' WHEN links IS NULL THEN 'unlisted'
        ELSE 'delivered' END AS file_status,
    coalesce(deliveries, 0) AS deliveries, last_delivery_id, coalesce(last_lines, 0) AS last_lines
FROM listed_files FULL JOIN delivered USING (file_name)
