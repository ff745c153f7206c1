-- uses: weighted_history
SELECT * EXCLUDE (epoch, step) FROM weighted_history WHERE epoch IS NULL
