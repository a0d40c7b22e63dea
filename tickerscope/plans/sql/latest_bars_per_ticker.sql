-- The 100 newest corrected bars per ticker.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY Stock_Symbol, Date ORDER BY updated_at DESC) AS vr
    FROM bars
), k AS (
    SELECT *, row_number() OVER (PARTITION BY Stock_Symbol ORDER BY Date DESC) AS bar_rank
    FROM v WHERE vr = 1
)
SELECT Stock_Symbol, Date, CAST(bar_rank AS INTEGER) AS bar_rank, close, adjusted_close, volume, updated_at
FROM k WHERE bar_rank <= 100
