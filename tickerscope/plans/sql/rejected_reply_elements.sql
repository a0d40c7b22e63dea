-- Rejected single elements of the chosen usable symbol and price replies, with the failing field.
WITH d AS (
    SELECT DISTINCT * FROM responses WHERE kind IN ('symbol_search', 'daily_series')
), c AS (
    SELECT *, row_number() OVER (PARTITION BY kind, run_date, request_key
                                 ORDER BY received_at DESC, response_id DESC) AS rn
    FROM d
), ok AS (
    SELECT kind, run_date, request_key, payload FROM c
    WHERE rn = 1 AND payload IS NOT NULL AND coalesce(json_valid(payload), false)
      AND json_type(payload) = 'OBJECT'
), sym AS (
    SELECT run_date, request_key, i,
           json_extract_string(json_extract(payload, '$.bestMatches'), '$[' || (i - 1) || '].' || '"9. matchScore"') AS sc
    FROM (SELECT run_date, request_key, payload,
                 unnest(range(1, CAST(json_array_length(payload, '$.bestMatches') AS BIGINT) + 1)) AS i
          FROM ok WHERE kind = 'symbol_search' AND json_type(payload, '$.bestMatches') = 'ARRAY')
), ser AS (
    SELECT run_date, request_key, k,
           json_extract_string(payload, '$."Time Series (Daily)"."' || k || '"."5. adjusted close"') AS a,
           json_extract_string(payload, '$."Time Series (Daily)"."' || k || '"."6. volume"') AS vol
    FROM (SELECT run_date, request_key, payload, unnest(json_keys(payload, '$."Time Series (Daily)"')) AS k
          FROM ok WHERE kind = 'daily_series' AND json_type(payload, '$."Time Series (Daily)"') = 'OBJECT')
)
SELECT 'symbol_search' AS kind, run_date, request_key, CAST(i AS VARCHAR) AS element,
       '9. matchScore' AS field, sc AS raw_value
FROM sym WHERE NOT coalesce(regexp_full_match(sc, '[+-]?[0-9]+(\.[0-9]+)?'), false)
UNION ALL
SELECT 'daily_series', run_date, request_key, k,
       CASE WHEN NOT coalesce(regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN '5. adjusted close'
            ELSE '6. volume' END,
       CASE WHEN NOT coalesce(regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN a ELSE vol END
FROM ser
WHERE NOT coalesce(regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?'), false)
   OR NOT coalesce(regexp_full_match(vol, '[0-9]+'), false)
