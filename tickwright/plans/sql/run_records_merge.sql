WITH stored_values AS (
  SELECT run_id, 'param' AS entry_kind, unnest(map_keys(params)) AS entry_name,
         unnest(map_values(params)) AS text_value, NULL::DOUBLE AS number_value
  FROM training_runs
  UNION ALL
  SELECT run_id, 'tag', unnest(map_keys(run_tags)), unnest(map_values(run_tags)), NULL
  FROM training_runs
  UNION ALL
  SELECT run_id, 'metric', unnest(map_keys(metrics)), NULL, unnest(map_values(metrics))
  FROM training_runs
), all_values AS (
  SELECT *, false AS is_logged FROM stored_values
  UNION ALL BY NAME
  SELECT *, true AS is_logged FROM run_entries WHERE entry_kind IN ('param', 'metric', 'tag')
)
SELECT run_id, entry_kind, entry_name, experiment,
       if(entry_kind = 'metric', NULL, text_value) AS text_value,
       if(entry_kind = 'metric' AND NOT isnan(number_value), number_value, NULL) AS number_value,
       CASE WHEN bool_and(is_logged) OVER entry THEN 'inserted'
            WHEN is_logged THEN 'updated' ELSE 'kept' END AS merge_action
FROM all_values LEFT JOIN training_runs USING (run_id)
WINDOW entry AS (PARTITION BY run_id, entry_kind, entry_name)
QUALIFY row_number() OVER (entry ORDER BY is_logged DESC, logged_at DESC, entry_id DESC) = 1
