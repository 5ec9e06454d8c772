-- uses: township_keys, rejected_keys
SELECT
    parcel,
    valid_year AS year,
    min(line_no) AS first_line_no,
    arg_min(url, line_no) AS url,
    count(*) AS times_listed,
    (SELECT count(*) FROM rejected_keys r WHERE r.parcel = k.parcel AND r.year = k.valid_year) AS earlier_failures
FROM township_keys k
WHERE parcel <> '' AND valid_year IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM record_archive a WHERE a.parcel_number = k.parcel AND a.year = k.valid_year)
GROUP BY parcel, valid_year
