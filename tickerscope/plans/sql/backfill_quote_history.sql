-- Quote history that starts with the provider's whole one and is then updated by three refresh runs.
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
, rows AS (
    SELECT s.Company_Name, s.Company_ID, s.Stock_Symbol, acc.Date, acc.price AS Stock_price,
           acc.volume AS Volume, s.Stock_Region, s.Stock_Currency, acc.run_date
    FROM s JOIN acc ON s.Stock_Symbol = acc.request_key
    WHERE acc.run_date IN (DATE '2024-02-28', DATE '2024-02-29', DATE '2024-03-01')
    UNION ALL
    SELECT s.Company_Name, s.Company_ID, s.Stock_Symbol, b.Date, abs(b.adjusted_close), b.volume,
           s.Stock_Region, s.Stock_Currency, DATE '1900-01-01'
    FROM s JOIN (SELECT *, row_number() OVER (PARTITION BY Stock_Symbol, Date ORDER BY updated_at DESC) AS n
                 FROM bars) b ON s.Stock_Symbol = b.Stock_Symbol
    WHERE b.n = 1 AND b.adjusted_close IS NOT NULL AND b.volume IS NOT NULL
)
SELECT Company_Name, Company_ID, Stock_Symbol, Date, arg_max_null(Stock_price, run_date) AS Stock_price,
       arg_max_null(Volume, run_date) AS Volume, Stock_Region, Stock_Currency, nullif(max(run_date), DATE '1900-01-01') AS last_run
FROM rows
GROUP BY Company_Name, Company_ID, Stock_Symbol, Stock_Region, Stock_Currency, Date
