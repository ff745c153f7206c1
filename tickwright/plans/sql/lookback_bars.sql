-- uses: finite_bars
WITH placed AS (
  SELECT *, make_timestamptz(epoch_us(ts) // grain * grain) AS bucket_start,
         (SELECT max(extraction_time) FROM market_bars) AS as_of
  FROM (SELECT *, unnest([30, 365]) AS lookback_days, unnest([3600000000, 86400000000]) AS grain
        FROM finite_bars)
  WHERE ts BETWEEN as_of - to_hours(24 * lookback_days) AND as_of
)
SELECT lookback_days, coin_id, vs_currency, bucket_start, ts AS last_ts, price, market_cap, volume,
       count(*) OVER bucket AS n_bars
FROM placed
WINDOW bucket AS (PARTITION BY lookback_days, coin_id, vs_currency, bucket_start)
QUALIFY row_number() OVER (
  bucket ORDER BY ts DESC, extraction_time DESC,
                  price DESC NULLS LAST, market_cap DESC NULLS LAST, volume DESC NULLS LAST
) = 1
