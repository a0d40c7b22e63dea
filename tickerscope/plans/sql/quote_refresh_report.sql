-- Per ticker of the stored map: status of its daily-series reply of 2024-03-01 and bar counts.
WITH d AS (
    SELECT DISTINCT * FROM responses WHERE kind = 'daily_series' AND run_date = DATE '2024-03-01'
), c AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, request_key
                                 ORDER BY received_at DESC, response_id DESC) AS rn
    FROM d
), ch AS (
    SELECT run_date, request_key, json_extract(payload, '$."Time Series (Daily)"') AS ts
    FROM c
    WHERE rn = 1 AND payload IS NOT NULL AND coalesce(json_valid(payload), false)
      AND json_type(payload) = 'OBJECT'
      AND json_type(payload, '$."Time Series (Daily)"') = 'OBJECT'
), e AS (
    SELECT run_date, request_key, k, json_extract(ts, '$."' || k || '"') AS bar
    FROM (SELECT run_date, request_key, ts, unnest(json_keys(ts)) AS k FROM ch)
), v AS (
    SELECT run_date, request_key, k,
           json_extract_string(bar, '$."5. adjusted close"') AS a,
           json_extract_string(bar, '$."6. volume"') AS vol
    FROM e
), st AS (
    SELECT request_key,
        CASE
            WHEN payload IS NULL THEN 'no_response'
            WHEN NOT coalesce(json_valid(payload), false) THEN 'malformed'
            WHEN json_type(payload) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(payload, '$."Time Series (Daily)"') IS NULL THEN 'missing_root'
            WHEN json_type(payload, '$."Time Series (Daily)"') <> 'OBJECT' THEN 'malformed'
            WHEN len(json_keys(payload, '$."Time Series (Daily)"')) = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM c WHERE rn = 1
), cnt AS (
    SELECT request_key,
           count(*) FILTER (WHERE regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?')
                            AND regexp_full_match(vol, '[0-9]+') AND TRY_CAST(vol AS BIGINT) IS NOT NULL) AS n_bars,
           count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?'), false)
                            AND coalesce(regexp_full_match(vol, '[0-9]+'), false)
                            AND TRY_CAST(vol AS BIGINT) IS NOT NULL)) AS n_rej
    FROM v GROUP BY request_key
), t AS (
    SELECT DISTINCT Stock_Symbol FROM symbols
)
SELECT t.Stock_Symbol,
       CASE WHEN t.Stock_Symbol IS NULL OR t.Stock_Symbol IN ('', 'N/A') THEN 'skipped'
            WHEN st.status IS NULL THEN 'no_response' ELSE st.status END AS status,
       CAST(CASE WHEN st.status = 'ok' AND NOT (t.Stock_Symbol IS NULL OR t.Stock_Symbol IN ('', 'N/A'))
                 THEN coalesce(cnt.n_bars, 0) ELSE 0 END AS BIGINT) AS n_bars,
       CAST(CASE WHEN st.status = 'ok' AND NOT (t.Stock_Symbol IS NULL OR t.Stock_Symbol IN ('', 'N/A'))
                 THEN coalesce(cnt.n_rej, 0) ELSE 0 END AS BIGINT) AS n_rejected
FROM t LEFT JOIN st ON t.Stock_Symbol = st.request_key
       LEFT JOIN cnt ON t.Stock_Symbol = cnt.request_key
