-- uses: rejected_keys
SELECT
    coalesce(error, '') AS error,
    count(*) AS attempts,
    count(*) / (SELECT count(*) FROM reject_archive) AS share,
    count(DISTINCT (parcel, year)) FILTER (year IS NOT NULL) AS n_keys,
    count(DISTINCT (parcel, year)) FILTER (recovered) AS recovered_keys,
    min(year) AS first_year,
    max(year) AS last_year
FROM (
    SELECT *, EXISTS (SELECT 1 FROM record_archive a WHERE a.parcel_number = r.parcel AND a.year = r.year) AS recovered
    FROM rejected_keys r
)
GROUP BY 1
