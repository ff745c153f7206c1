-- uses: distinct_lines
WITH flights AS (
  SELECT line_id, model_name, ts, epoch_us(ts) AS began,
         epoch_us(ts) + greatest(coalesce(round(duration_s * 1e6), 1), 1)::HUGEINT AS ended
  FROM distinct_lines
), levels AS (
  SELECT a.line_id, model_name, a.ts, count(*) AS in_flight
  FROM flights a JOIN flights b USING (model_name)
  WHERE b.began <= a.began AND a.began < b.ended GROUP BY ALL
)
SELECT model_name, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start, count(*) AS n_started,
       max(in_flight) AS peak_in_flight
FROM levels GROUP BY ALL
