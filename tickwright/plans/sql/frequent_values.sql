-- uses: measure_cells
SELECT coin_id, vs_currency, column_name,
       (row_number() OVER (measure ORDER BY count(*) DESC, x))::INT AS value_rank,
       x AS cell_value, count(*) AS frequency, count(*) / sum(count(*)) OVER measure AS share
FROM measure_cells WHERE x IS NOT NULL
GROUP BY coin_id, vs_currency, column_name, x
WINDOW measure AS (PARTITION BY coin_id, vs_currency, column_name)
QUALIFY value_rank <= 10
