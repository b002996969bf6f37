SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS page
FROM volume_pages
