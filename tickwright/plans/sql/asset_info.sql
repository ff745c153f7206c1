-- uses: response_objects
WITH newest AS (
  SELECT *, body -> 'market_data' AS market
  FROM response_objects WHERE endpoint = 'coin_info'
  QUALIFY row_number() OVER (
    PARTITION BY coin_id, vs_currency ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT coin_id, vs_currency, response_id, fetched_at,
       if(json_type(body, '/symbol') = 'VARCHAR', body ->> '/symbol', NULL) AS symbol,
       if(json_type(body, '/name') = 'VARCHAR', body ->> '/name', NULL) AS asset_name,
       if(json_type(body, '/description/en') = 'VARCHAR', body ->> '/description/en', NULL)
         AS description,
       try_cast(json_extract(body, '/market_cap_rank') || '' AS INT) AS market_cap_rank,
       if(json_type(body, '/categories') = 'ARRAY', json_array_length(body, '/categories')::INT, NULL)
         AS n_categories,
       try_cast(json_extract(market, '/current_price/' || vs_currency) || '' AS DOUBLE)
         AS current_price,
       try_cast(json_extract(market, '/market_cap/' || vs_currency) || '' AS DOUBLE) AS market_cap,
       try_cast(json_extract(market, '/total_volume/' || vs_currency) || '' AS DOUBLE)
         AS total_volume,
       try_cast(json_extract(market, '/circulating_supply') || '' AS DOUBLE) AS circulating_supply
FROM newest
