-- uses: feature_table
SELECT * FROM feature_table
QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency ORDER BY row_no) <= 100
