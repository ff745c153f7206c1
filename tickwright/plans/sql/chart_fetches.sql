-- uses: chart_responses
SELECT response_id, coin_id, vs_currency, fetched_at,
       coalesce(nullif(lookback_days, 0), 30) AS lookback_days,
       CASE WHEN usable THEN 'primary'
            WHEN http_status >= 400 AND http_status NOT IN (401, 429) THEN NULL
            ELSE 'substitute' END AS data_source
FROM chart_responses
