-- uses: distinct_lines
-- Each line once for each of the ten sliding windows that hold it.
SELECT *, time_bucket(INTERVAL 30 SECOND, ts) + to_seconds(30 * unnest(range(1, 11))) AS window_end
FROM distinct_lines
