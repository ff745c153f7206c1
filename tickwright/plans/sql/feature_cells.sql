-- uses: all_feature_rows
-- One row per non-null number of the feature rows.
UNPIVOT (SELECT coin_id, vs_currency, row_no,
                COLUMNS(* EXCLUDE (coin_id, vs_currency, row_no, ts, extraction_time))::DOUBLE
         FROM all_feature_rows)
ON COLUMNS(* EXCLUDE (coin_id, vs_currency, row_no)) INTO NAME column_name VALUE x
