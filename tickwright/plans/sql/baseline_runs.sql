-- uses: run_headlines
SELECT * FROM run_headlines
WHERE recency BETWEEN 2 AND 20 AND rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY rmse, recency) = 1
