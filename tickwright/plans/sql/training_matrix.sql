-- uses: packed_feature_rows
SELECT coin_id, vs_currency, row_no, [coalesce(x, 0) FOR x IN inputs] AS features,
       target_price_1h AS label, (len(inputs) - list_count(inputs))::INT AS n_filled
FROM (SELECT *, [price, market_cap, volume] || engineered AS inputs FROM packed_feature_rows)
WHERE target_price_1h IS NOT NULL
