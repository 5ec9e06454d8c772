SELECT *, regexp_replace(account_number, '[^\p{Nd}X]', '', 'g') AS parcel
FROM parcel_listing
ORDER BY line_no
LIMIT 5
