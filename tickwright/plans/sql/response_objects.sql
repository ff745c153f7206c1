-- Successful responses whose payload is a JSON object.
SELECT *
FROM (SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload::JSON END AS body
      FROM source_responses WHERE http_status < 400)
WHERE json_type(body) = 'OBJECT'
