-- uses: run_headlines
SELECT experiment, run_id, model_type, rmse, r2,
       (SELECT first(bundle_id ORDER BY saved_at DESC, bundle_id DESC)
        FROM model_bundles b WHERE b.run_id = r.run_id) AS bundle_id
FROM run_headlines r
QUALIFY row_number() OVER (
  PARTITION BY experiment ORDER BY rmse NULLS LAST, start_time DESC, run_id) = 1
