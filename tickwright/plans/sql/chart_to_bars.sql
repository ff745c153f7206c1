-- uses: chart_responses
WITH points AS (
  SELECT response_id, coin_id, vs_currency, fetched_at,
         unnest(range(json_array_length(body -> 'prices')::BIGINT)) AS point_no,
         unnest(try_cast(body -> 'prices' AS DOUBLE[][])) AS p,
         unnest(try_cast(body -> 'market_caps' AS DOUBLE[][])) AS c,
         unnest(try_cast(body -> 'total_volumes' AS DOUBLE[][])) AS v
  FROM chart_responses
  WHERE usable
)
SELECT response_id, point_no::INT AS point_no, coin_id, vs_currency,
       make_timestamptz(floor(p[1])::BIGINT * 1000) AS ts,
       p[2] AS price, c[2] AS market_cap, v[2] AS volume, fetched_at AS extraction_time
FROM points
