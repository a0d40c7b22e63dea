-- Ticker-days with more than one bar version, first and kept adjusted close.
WITH v AS (SELECT DISTINCT Stock_Symbol, Date, updated_at, adjusted_close FROM bars)
SELECT Stock_Symbol, Date, count(*) AS n_versions,
       arg_min_null(adjusted_close, updated_at) AS first_adjusted_close,
       arg_max_null(adjusted_close, updated_at) AS kept_adjusted_close,
       max(updated_at) AS kept_updated_at
FROM v GROUP BY Stock_Symbol, Date HAVING count(*) >= 2
