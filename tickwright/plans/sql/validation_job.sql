-- uses: quality_report
SELECT coin_id, vs_currency,
       (max(observed) FILTER (check_name = 'row_count_check'))::BIGINT AS n_rows,
       bool_and(passed) FILTER (severity = 'error') AS passed,
       (count(*) FILTER (passed))::INT AS passed_checks,
       (count(*) FILTER (NOT passed))::INT AS failed_checks,
       coalesce(string_agg(check_name, ',' ORDER BY check_name != 'schema_validation', check_name)
                FILTER (severity = 'error' AND NOT passed), '') AS failed_errors
FROM quality_report GROUP BY coin_id, vs_currency
