-- uses: listed_keys, latest_captures
SELECT
    url,
    coalesce(listings, 0) AS times_listed,
    coalesce(c.captures, 0) AS captures,
    fetched_at AS last_fetched_at,
    CASE
        WHEN listings IS NULL THEN 'unlisted'
        WHEN capture_id IS NULL THEN 'never_fetched'
        WHEN http_status = 200 AND html_bytes > 0 THEN 'fetched'
        ELSE 'failed'
    END AS status
FROM (SELECT url, count(*) AS listings FROM listed_keys GROUP BY url)
FULL JOIN latest_captures c USING (url)
