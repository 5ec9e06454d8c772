-- uses: township_keys
SELECT line_no, township_code, parcel, year, url FROM township_keys
