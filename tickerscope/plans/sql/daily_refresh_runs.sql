-- The log of four daily refreshes: an empty run leaves the stored snapshot of the run before.
WITH quotes AS (
    WITH d AS (
        SELECT DISTINCT * FROM responses WHERE kind = 'daily_series'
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
    ), acc AS (
        SELECT run_date, request_key, CAST(try_strptime(k, '%Y-%m-%d') AS DATE) AS Date,
               abs(TRY_CAST(a AS DOUBLE)) AS price, TRY_CAST(vol AS BIGINT) AS volume
        FROM v
        WHERE regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(vol, '[0-9]+')
          AND TRY_CAST(vol AS BIGINT) IS NOT NULL
    )
    , s AS (
        SELECT DISTINCT * FROM symbols WHERE Stock_Symbol IS NOT NULL AND Stock_Symbol NOT IN ('', 'N/A')
    )
    SELECT acc.run_date, s.Company_Name, s.Company_ID, s.Stock_Symbol, acc.Date, acc.price AS Stock_price,
           acc.volume AS Volume, s.Stock_Region, s.Stock_Currency
    FROM s JOIN acc ON s.Stock_Symbol = acc.request_key
), news AS (
    WITH d AS (
        SELECT DISTINCT * FROM responses WHERE kind = 'article_search'
          AND request_key IN (SELECT Company_Name FROM watchlist)
    ), c AS (
        SELECT *, row_number() OVER (PARTITION BY run_date, request_key
                                     ORDER BY received_at DESC, response_id DESC) AS rn
        FROM d
    ), ok AS (
        SELECT run_date, request_key, json_extract(payload, '$.articles.results') AS arr
        FROM c
        WHERE rn = 1 AND payload IS NOT NULL AND coalesce(json_valid(payload), false)
          AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.articles') = 'OBJECT'
          AND json_type(payload, '$.articles.results') = 'ARRAY'
    ), e AS (
        SELECT run_date, request_key, i, json_extract(arr, '$[' || (i - 1) || ']') AS el
        FROM (SELECT run_date, request_key, arr,
                     unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS i FROM ok)
    )
    SELECT run_date FROM e WHERE json_type(el) = 'OBJECT'
), runs AS (
    SELECT unnest([DATE '2024-02-28', DATE '2024-02-29', DATE '2024-03-01', DATE '2024-03-02']) AS run_date
), counted AS (
    SELECT run_date, 'quotes' AS dataset, (SELECT count(*) FROM quotes q WHERE q.run_date = r.run_date) AS new_rows
    FROM runs r
    UNION ALL
    SELECT run_date, 'news', (SELECT count(*) FROM news n WHERE n.run_date = r.run_date) FROM runs r
), stored AS (
    SELECT *, max(CASE WHEN new_rows > 0 THEN run_date END) OVER (PARTITION BY dataset ORDER BY run_date) AS stored_run
    FROM counted
)
SELECT s.run_date, s.dataset, s.new_rows, s.new_rows > 0 AS replaced, s.stored_run, coalesce(o.new_rows, 0) AS stored_rows
FROM stored s LEFT JOIN counted o ON o.dataset = s.dataset AND o.run_date = s.stored_run
