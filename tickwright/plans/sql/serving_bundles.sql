SELECT *, count(*) OVER (PARTITION BY model_name) AS n_bundles FROM model_bundles
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, bundle_id DESC) = 1
