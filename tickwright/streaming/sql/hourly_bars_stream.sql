-- uses: finite_bars
SELECT coin_id, vs_currency, time_bucket(INTERVAL 1 HOUR, ts) AS bucket_start, ts AS last_ts,
       price, market_cap, volume, count(*) OVER bucket AS n_bars
FROM finite_bars
WHERE ts IS NOT NULL
WINDOW bucket AS (PARTITION BY coin_id, vs_currency, time_bucket(INTERVAL 1 HOUR, ts))
QUALIFY row_number() OVER (
  bucket ORDER BY ts DESC, extraction_time DESC,
                  price DESC NULLS LAST, market_cap DESC NULLS LAST, volume DESC NULLS LAST
) = 1
