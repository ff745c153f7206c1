-- uses: extract_job, chart_fetches
WITH measured AS (
  SELECT f.response_id, f.coin_id, f.vs_currency, f.data_source,
         count(point_no) AS n,
         [n - count(ts), n - count(price), n - count(market_cap), n - count(volume)] AS null_counts,
         list_max(null_counts) <= 0.01 * n AS nulls_ok,
         coalesce(least(min(price), min(market_cap), min(volume)) >= 0, true) AS range_ok,
         n = count(DISTINCT ts) + least(null_counts[1], 1) AS duplicates_ok,
         coalesce(max(ts) >= f.fetched_at - INTERVAL 24 HOUR, false) AS fresh,
         nulls_ok AND range_ok AND n >= 100 AS passed
  FROM chart_fetches f LEFT JOIN extract_job USING (response_id)
  GROUP BY f.response_id, f.coin_id, f.vs_currency, f.data_source, f.fetched_at
), framed AS (
  -- A row is complete if none of its features has a null operand or a zero divisor.
  SELECT response_id, price,
         ts IS NOT NULL AND lead(price) OVER w != 0 AND lag(volume, 24) OVER w IS NOT NULL
         AND lag(price, 1) OVER w != 0 AND lag(price, 3) OVER w != 0 AND lag(price, 6) OVER w != 0
         AND lag(price, 12) OVER w != 0 AND lag(price, 24) OVER w != 0
         AND count(price + volume + market_cap) OVER w24 = 24 AND avg(volume) OVER w24 != 0
         AND max(price) OVER w6 > min(price) OVER w6 AS complete
  FROM extract_job
  WHERE response_id IN (SELECT response_id FROM measured WHERE passed)
  WINDOW w AS (PARTITION BY response_id ORDER BY ts, price, market_cap, volume, point_no),
         w6 AS (w ROWS 5 PRECEDING), w24 AS (w ROWS 23 PRECEDING)
), processed AS (
  SELECT response_id, count(*) AS n_processed, avg(price) AS price_mean,
         stddev_samp(price) AS price_std, min(price) AS price_min, max(price) AS price_max
  FROM framed WHERE complete GROUP BY ALL
)
SELECT response_id, coin_id, vs_currency, data_source,
       CASE WHEN data_source IS NULL THEN 'extract_failed'
            WHEN passed THEN 'completed' ELSE 'gate_failed' END AS outcome,
       if(data_source IS NULL, NULL, n) AS raw_rows,
       if(data_source IS NULL, NULL,
          1 + nulls_ok::INT + (n >= 100)::INT + range_ok::INT + duplicates_ok::INT + fresh::INT)
         AS checks_passed,
       100 * list_sum(null_counts)::DOUBLE / nullif(4 * n, 0) AS null_pct,
       if(passed, coalesce(n_processed, 0), NULL) AS processed_rows,
       if(passed, 73, NULL) AS feature_count,
       price_mean, price_std, price_min, price_max
FROM measured LEFT JOIN processed USING (response_id)
