-- uses: all_feature_rows
WITH layout AS (
  SELECT column_name, row_number() OVER ()::INT AS column_no,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'INTEGER' THEN 'int' ELSE 'timestamp' END AS data_type
  FROM (DESCRIBE SELECT * EXCLUDE (row_no) FROM all_feature_rows)
), counts AS (
  SELECT *, (SELECT count(*) FROM market_bars) - non_null_count AS null_count
  FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_no))) FROM all_feature_rows)
        ON COLUMNS(*) INTO NAME column_name VALUE non_null_count)
)
SELECT column_name, column_no, data_type, null_count, non_null_count,
       100 * null_count / nullif(null_count + non_null_count, 0) AS null_pct,
       coalesce(null_pct > 5, false) AS flagged,
       (sum(null_count) OVER ())::BIGINT AS total_missing,
       coalesce(nullif(concat_ws(',',
         if(contains(column_name, 'lag'), 'lag', NULL),
         if(contains(column_name, 'rolling'), 'rolling', NULL),
         if(regexp_matches(column_name, 'hour|day|week|month|is_'), 'time', NULL),
         if(regexp_matches(column_name, 'rsi|macd|bb_|ema|sma|momentum|volatility'), 'technical', NULL),
         if(column_name IN ('ts', 'price', 'market_cap'), 'base', NULL)), ''), 'other') AS categories
FROM layout JOIN counts USING (column_name)
