-- Ticker-days whose accepted price or volume differs between the first and last run delivering them.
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
, per AS (
    SELECT request_key, Date, count(*) AS n_runs,
           arg_min_null(price, run_date) AS first_price, arg_max_null(price, run_date) AS last_price,
           arg_min_null(volume, run_date) AS first_volume, arg_max_null(volume, run_date) AS last_volume,
           min(run_date) AS first_run, max(run_date) AS last_run
    FROM acc GROUP BY request_key, Date
)
SELECT request_key, Date, n_runs, first_run, last_run, first_price, last_price, first_volume, last_volume
FROM per
WHERE n_runs >= 2 AND (first_price IS DISTINCT FROM last_price OR first_volume IS DISTINCT FROM last_volume)
