-- uses: township_keys
SELECT
    line_no, parcel, year, key_pos,
    (SELECT min(i) FROM range(1, 11) AS slices(i) WHERE key_pos <= n * i // 10)::INTEGER AS batch_no
FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS key_pos, count(*) OVER () AS n FROM township_keys)
