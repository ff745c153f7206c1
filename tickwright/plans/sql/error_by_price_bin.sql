-- uses: usable_forecasts
WITH ranges AS (
  SELECT coin_id, vs_currency, model_type, min(y_true) = max(y_true) AS flat,
         if(flat, 0.001 * coalesce(nullif(abs(min(y_true)), 0), 1), 0) AS pad,
         min(y_true) - pad AS lo, max(y_true) + pad AS hi
  FROM usable_forecasts GROUP BY coin_id, vs_currency, model_type
), placed AS (
  SELECT *, if(flat, 5, greatest(ceil((y_true - lo) / nullif(hi - lo, 0) * 10), 1)) AS own_bin,
         unnest(range(1, 11))::INT AS bin_no
  FROM usable_forecasts JOIN ranges USING (coin_id, vs_currency, model_type)
)
SELECT coin_id, vs_currency, model_type, bin_no, lo + (bin_no - 1) * (hi - lo) / 10 AS bin_low,
       (hi - lo) / 10 AS bin_width, count(*) FILTER (own_bin = bin_no) AS n_pairs,
       avg(abs(e)) FILTER (own_bin = bin_no) AS mae
FROM placed GROUP BY coin_id, vs_currency, model_type, bin_no, lo, hi
