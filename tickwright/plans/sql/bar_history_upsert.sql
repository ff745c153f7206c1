-- uses: finite_bars, chart_to_bars
WITH rivals AS (
  SELECT *, false AS fetched FROM finite_bars
  UNION ALL BY NAME
  SELECT *, true AS fetched FROM chart_to_bars
)
SELECT coin_id, vs_currency, ts, price, market_cap, volume, extraction_time,
       CASE WHEN bool_and(fetched) OVER bar THEN 'inserted'
            WHEN fetched THEN 'updated' ELSE 'kept' END AS merge_action
FROM rivals
WHERE ts IS NOT NULL
WINDOW bar AS (PARTITION BY coin_id, vs_currency, ts)
QUALIFY row_number() OVER (
  bar ORDER BY extraction_time DESC, fetched DESC, response_id DESC, point_no DESC,
               price DESC NULLS LAST, market_cap DESC NULLS LAST, volume DESC NULLS LAST
) = 1
