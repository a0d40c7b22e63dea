-- Per Company_ID: status of its symbol-search reply of 2024-02-27, rows above 0.299 and rejects.
WITH d AS (
    SELECT DISTINCT * FROM responses WHERE kind = 'symbol_search' AND run_date = DATE '2024-02-27'
), c AS (
    SELECT *, row_number() OVER (PARTITION BY request_key
                                 ORDER BY received_at DESC, response_id DESC) AS rn
    FROM d
), st AS (
    SELECT request_key, payload,
        CASE
            WHEN payload IS NULL THEN 'no_response'
            WHEN NOT coalesce(json_valid(payload), false) THEN 'malformed'
            WHEN json_type(payload) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(payload, '$.bestMatches') IS NULL THEN 'missing_root'
            WHEN json_type(payload, '$.bestMatches') <> 'ARRAY' THEN 'malformed'
            WHEN json_array_length(payload, '$.bestMatches') = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM c WHERE rn = 1
), e AS (
    SELECT request_key,
           json_extract_string(json_extract(payload, '$.bestMatches'), '$[' || (i - 1) || '].' || '"9. matchScore"') AS sc
    FROM (SELECT request_key, payload,
                 unnest(range(1, CAST(json_array_length(payload, '$.bestMatches') AS BIGINT) + 1)) AS i
          FROM st WHERE status = 'ok')
), cnt AS (
    SELECT request_key,
           count(*) FILTER (WHERE regexp_full_match(sc, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(sc AS DOUBLE) > 0.299) AS n_rows,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(sc, '[+-]?[0-9]+(\.[0-9]+)?'), false)) AS n_rej
    FROM e GROUP BY request_key
), ids AS (
    SELECT Company_ID, bool_or(Company_Name IS NOT NULL AND Company_Name NOT IN ('', 'N/A')) AS valid
    FROM companies GROUP BY Company_ID
)
SELECT ids.Company_ID,
       CASE WHEN NOT ids.valid THEN 'skipped' WHEN st.status IS NULL THEN 'no_response' ELSE st.status END AS status,
       CAST(CASE WHEN ids.valid AND st.status = 'ok' THEN coalesce(cnt.n_rows, 0) ELSE 0 END AS BIGINT) AS n_rows,
       CAST(CASE WHEN ids.valid AND st.status = 'ok' THEN coalesce(cnt.n_rej, 0) ELSE 0 END AS BIGINT) AS n_rejected
FROM ids LEFT JOIN st ON ids.Company_ID = st.request_key
         LEFT JOIN cnt ON ids.Company_ID = cnt.request_key
