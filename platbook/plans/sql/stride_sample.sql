-- uses: township_keys
SELECT row_number() OVER (ORDER BY line_no) - 1 AS key_index, line_no, parcel, year
FROM township_keys
QUALIFY key_index % 1000 = 0
