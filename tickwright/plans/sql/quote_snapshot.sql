-- uses: response_objects
-- Casting a member's JSON text gives null unless it is a number.
WITH quotes AS (
  SELECT *, json_extract(body, '/' || coin_id) AS quote, '/' || vs_currency AS member
  FROM response_objects WHERE endpoint = 'simple_price'
)
SELECT response_id, coin_id, vs_currency, fetched_at,
       coalesce(len(json_keys(quote)) > 0, false) AS found,
       try_cast(json_extract(quote, member) || '' AS DOUBLE) AS price,
       try_cast(json_extract(quote, member || '_market_cap') || '' AS DOUBLE) AS market_cap,
       try_cast(json_extract(quote, member || '_24h_vol') || '' AS DOUBLE) AS volume_24h,
       try_cast(json_extract(quote, member || '_24h_change') || '' AS DOUBLE) AS change_24h,
       to_timestamp(try_cast(json_extract(quote, '/last_updated_at') || '' AS DOUBLE))
         AS last_updated_at
FROM quotes
