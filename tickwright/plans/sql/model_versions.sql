-- Applies each model's events one by one to a list of stages; a deleted version's stage is null.
WITH RECURSIVE steps AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY event_time, event_id) AS step
  FROM registry_events
), replayed AS (
  SELECT DISTINCT model_name, 0::BIGINT AS step, []::VARCHAR[] AS stages FROM steps
  UNION ALL
  SELECT e.model_name, e.step,
         CASE WHEN event_kind = 'register' THEN list_append(stages, 'None')
              WHEN version_no < 1 OR stages[version_no] IS NULL THEN stages
              WHEN event_kind = 'delete'
                THEN list_transform(stages, lambda s, v: if(v = version_no, NULL, s))
              WHEN event_kind = 'transition' AND stage IN ('None', 'Staging', 'Production', 'Archived')
                THEN list_transform(stages, lambda s, v:
                  CASE WHEN v = version_no THEN stage
                       WHEN s = stage AND s IN ('Staging', 'Production')
                            AND coalesce(archive_existing, true) THEN 'Archived'
                       ELSE s END)
              ELSE stages END
  FROM replayed r JOIN steps e ON e.model_name = r.model_name AND e.step = r.step + 1
), registered AS (
  SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY step))::INT AS version_no,
         run_id, description, event_time AS created_at
  FROM steps WHERE event_kind = 'register'
)
SELECT model_name, version_no, stages[version_no] AS stage, run_id, description, created_at
FROM registered
JOIN (SELECT model_name, arg_max(stages, step) AS stages FROM replayed GROUP BY ALL) USING (model_name)
WHERE stages[version_no] IS NOT NULL
