SELECT replace(href, 'http://files.example.org/corpus/', '') AS file_name, count(*) AS links
FROM (
    SELECT trim(unnest(regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?(-->|$)', ' ', 'g'),
        '(?is)<a\s(?:(?:[^>"'']|"[^"]*"|''[^'']*'')*?\s)??'
            || 'href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)',
        1)), '"''') AS href
    FROM index_pages
)
WHERE contains(href, 'eng-all-2gram-20120701') AND regexp_matches(href, '(?s)[a-z]{2}.gz')
GROUP BY ALL
