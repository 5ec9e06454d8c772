-- The listed keys of the townships under study.
-- uses: listed_keys
SELECT * FROM listed_keys WHERE township_code IN ('01', '02', '06', '11')
