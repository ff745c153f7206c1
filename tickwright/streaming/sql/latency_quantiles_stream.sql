-- uses: windowed_lines
WITH windows AS (
  SELECT model_name, window_end, count(*) AS n_requests, list(duration_s) AS durations,
         [0, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 10]::DOUBLE[] AS bounds
  FROM windowed_lines WHERE endpoint = '/predict' AND duration_s IS NOT NULL
  GROUP BY model_name, window_end
), counted AS (
  SELECT *, [0] || [len([d FOR d IN durations IF d <= b]) FOR b IN bounds[2:]] AS counts,
         unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q
  FROM windows
), located AS (
  SELECT *, list_position([c >= q * n_requests FOR c IN counts], true) AS i,
         coalesce(bounds[i - 1] + (bounds[i] - bounds[i - 1]) * (q * n_requests - counts[i - 1])
                                  / (counts[i] - counts[i - 1]), 10) AS latency
  FROM counted
)
SELECT model_name, window_end, n_requests, max(latency) FILTER (q = 0.5) AS p50,
       max(latency) FILTER (q = 0.95) AS p95, max(latency) FILTER (q = 0.99) AS p99
FROM located GROUP BY ALL
