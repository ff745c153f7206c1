-- Every bundle's terms, with the defaults applied.
SELECT bundle_id, term.feature, coalesce(term.center, 0) AS center,
       coalesce(nullif(term.spread, 0), 1) AS spread, coalesce(term.weight, 0) AS weight
FROM (SELECT bundle_id, unnest(terms) AS term FROM model_bundles)
