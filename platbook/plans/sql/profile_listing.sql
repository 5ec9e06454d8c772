-- uses: column_profiles
SELECT * EXCLUDE (dataset) FROM column_profiles WHERE dataset = 'listing'
