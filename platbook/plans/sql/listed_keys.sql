-- The key and page address of every listing row, with the year as an integer where it is valid.
SELECT
    line_no,
    township_code,
    parcel,
    year,
    'https://parcels.example/parcel/view/' || parcel || '/' || year AS url,
    TRY_CAST(regexp_extract(year, '^[\t-\r\x{85}\p{Z}]*([+-]?[0-9]{1,9})[\t-\r\x{85}\p{Z}]*$', 1) AS INTEGER)
        AS valid_year
FROM (
    SELECT
        line_no,
        township_code,
        regexp_replace(coalesce(account_number, ''), '[^\p{Nd}X]', '', 'g') AS parcel,
        coalesce(year, '') AS year
    FROM parcel_listing
)
