-- uses: classified_pages
SELECT fetched_at::DATE AS fetch_day, count(*) AS requests,
    count(*) FILTER (page_status IN ('missing', 'malformed', 'error')) AS failed,
    count(*) FILTER (page_status = 'end') AS empty,
    count(*) FILTER (page_status = 'ok' AND attempt > 1) AS repeated,
    count(*) FILTER (page_status = 'ok' AND attempt = 1) AS useful,
    sum(if(attempt = 1, item_count, 0))::BIGINT AS volumes
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY search_id, start_index, page_status ORDER BY page_id) AS attempt
    FROM classified_pages
)
GROUP BY ALL
