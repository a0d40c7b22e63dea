-- Pairs added by the fresh reply-based resolution of 2024-02-27, and stored pairs it no longer returns.
WITH fresh AS (
    SELECT DISTINCT Company_ID, Stock_Symbol FROM (
WITH d AS (
    SELECT DISTINCT * FROM responses WHERE kind = 'symbol_search' AND run_date = DATE '2024-02-27'
), c AS (
    SELECT *, row_number() OVER (PARTITION BY request_key
                                 ORDER BY received_at DESC, response_id DESC) AS rn
    FROM d
), ch AS (
    SELECT request_key, json_extract(payload, '$.bestMatches') AS arr
    FROM c
    WHERE rn = 1 AND payload IS NOT NULL AND coalesce(json_valid(payload), false)
      AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.bestMatches') = 'ARRAY'
), e AS (
    SELECT request_key, i, json_extract(arr, '$[' || (i - 1) || ']') AS el
    FROM (SELECT request_key, arr, unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS i FROM ch)
), v AS (
    SELECT request_key, i,
           json_extract_string(el, '$."1. symbol"') AS sym, json_extract_string(el, '$."2. name"') AS nm,
           json_extract_string(el, '$."3. type"') AS typ, json_extract_string(el, '$."4. region"') AS reg,
           json_extract_string(el, '$."8. currency"') AS cur, json_extract_string(el, '$."9. matchScore"') AS sc
    FROM e
), cand AS (
    SELECT request_key, nm, sym, reg, cur,
           CASE WHEN regexp_full_match(sc, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sc AS DOUBLE) END AS score
    FROM v
), comp AS (
    SELECT DISTINCT Company_Name, Company_ID FROM companies
    WHERE Company_Name IS NOT NULL AND Company_Name NOT IN ('', 'N/A')
)
SELECT comp.Company_Name, comp.Company_ID, cand.nm AS Stock_Name, cand.sym AS Stock_Symbol,
       cand.reg AS Stock_Region, cand.cur AS Stock_Currency
FROM comp JOIN cand ON comp.Company_ID = cand.request_key
WHERE cand.score > 0.299
    )
), stored AS (
    SELECT DISTINCT Company_ID, Stock_Symbol FROM symbols
    WHERE Stock_Symbol IS NOT NULL AND Stock_Symbol NOT IN ('', 'N/A')
), rep AS (
    SELECT Company_ID, status FROM (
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
    )
)
SELECT f.Company_ID, f.Stock_Symbol, 'added' AS change FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.Company_ID = f.Company_ID AND s.Stock_Symbol = f.Stock_Symbol)
UNION ALL
SELECT s.Company_ID, s.Stock_Symbol, 'dropped' FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE s.Company_ID = f.Company_ID AND s.Stock_Symbol = f.Stock_Symbol)
  AND s.Company_ID IN (SELECT Company_ID FROM rep WHERE status IN ('ok', 'empty'))
