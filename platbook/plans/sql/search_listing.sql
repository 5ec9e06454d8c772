-- uses: township_keys
SELECT * REPLACE (regexp_replace(account_number, '[^\p{Nd}X]', '', 'g') AS account_number)
FROM parcel_listing
WHERE line_no IN (SELECT line_no FROM township_keys WHERE valid_year IN (2023, 2024))
