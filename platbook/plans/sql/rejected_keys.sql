-- Every reject, with its year as an integer where it has a parcel and a valid year.
SELECT
    parcel,
    CASE WHEN parcel IS NOT NULL THEN
        TRY_CAST(regexp_extract(year, '^[\t-\r\x{85}\p{Z}]*([+-]?[0-9]{1,9})[\t-\r\x{85}\p{Z}]*$', 1) AS INTEGER)
    END AS year,
    error
FROM reject_archive
