-- uses: packed_feature_rows
SELECT * FROM packed_feature_rows
WHERE COLUMNS(*) IS NOT NULL AND list_count(engineered) = len(engineered)
