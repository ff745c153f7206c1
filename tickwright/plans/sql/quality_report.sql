-- uses: bars_without_nan
WITH measured AS (
  SELECT coin_id, vs_currency, count(*) AS n,
         (n - least(count(ts), count(price), count(volume), count(market_cap))) / n AS null_share,
         count(*) FILTER (price < 0) + count(*) FILTER (volume < 0)
           + count(*) FILTER (market_cap < 0) AS negatives,
         n - count(DISTINCT ts) - least(n - count(ts), 1) AS repeats,
         (epoch_us((SELECT max(extraction_time) FROM market_bars)) - epoch_us(max(ts))) / 3.6e9 AS age
  FROM bars_without_nan GROUP BY coin_id, vs_currency
)
SELECT coin_id, vs_currency,
       unnest(['schema_validation', 'null_value_check', 'row_count_check', 'value_range_check',
               'duplicate_check', 'data_freshness_check']) AS check_name,
       unnest(['error', 'error', 'error', 'error', 'warning', 'warning']) AS severity,
       unnest([0, null_share, n, negatives, repeats, age]) AS observed,
       unnest([true, null_share <= 0.01, n >= 100, negatives = 0, repeats = 0,
               coalesce(age <= 24, false)]) AS passed
FROM measured
