-- uses: finite_bars
SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY coin_id, vs_currency ORDER BY row_no)
            AS filled
FROM (SELECT *, row_number() OVER (
        PARTITION BY coin_id, vs_currency
        ORDER BY ts NULLS LAST, extraction_time, price NULLS LAST, market_cap NULLS LAST,
                 volume NULLS LAST) - 1 AS row_no
      FROM finite_bars)
