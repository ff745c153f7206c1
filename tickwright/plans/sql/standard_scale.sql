-- uses: feature_table, time_split
WITH cells AS (
  SELECT coin_id, vs_currency, row_no, split_name, unnest(range(66)) AS i,
         unnest([price, market_cap, volume] || engineered) AS x
  FROM feature_table JOIN time_split USING (coin_id, vs_currency, row_no)
), scaler AS (
  SELECT i, favg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
  FROM cells WHERE split_name = 'train' GROUP BY i
)
SELECT coin_id, vs_currency, row_no, split_name, list((x - center) / spread ORDER BY i) AS features
FROM cells JOIN scaler USING (i) GROUP BY ALL
