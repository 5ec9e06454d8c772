SELECT
    url, capture_id, fetched_at, http_status,
    strlen(html) AS html_bytes,
    count(DISTINCT capture_id) OVER (PARTITION BY url) AS captures,
    min(fetched_at) OVER (PARTITION BY url) AS first_fetched_at
FROM parcel_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
