-- uses: feature_table, validation_job
SELECT f.* FROM feature_table f JOIN validation_job USING (coin_id, vs_currency) WHERE passed
