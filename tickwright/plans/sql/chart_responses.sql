-- Chart responses, and whether each is usable.
WITH parsed AS (
  SELECT * EXCLUDE (payload),
         CASE WHEN http_status < 400 AND json_valid(payload) THEN payload::JSON END AS body
  FROM source_responses
  WHERE endpoint = 'market_chart'
), listed AS (
  SELECT *, [body -> 'prices', body -> 'market_caps', body -> 'total_volumes'] AS arrays
  FROM parsed
)
SELECT * EXCLUDE (arrays),
       list_bool_and([
         coalesce(json_type(a) = 'ARRAY' AND json_array_length(a) = json_array_length(arrays[1]), false)
         AND len([p FOR p IN json_extract(a, '$[*]') IF json_array_length(p) != 2]) = 0
         AND len([m FOR m IN json_extract(a, '$[*][*]')
                  IF json_type(m) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')]) = 0
         FOR a IN arrays
       ]) AS usable
FROM listed
