-- Quotes snapshot from the bar history: latest 100 corrected bars per valid map ticker.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY Stock_Symbol, Date ORDER BY updated_at DESC) AS vr
    FROM bars
), k AS (
    SELECT *, row_number() OVER (PARTITION BY Stock_Symbol ORDER BY Date DESC) AS bar_rank
    FROM v WHERE vr = 1
), s AS (
    SELECT DISTINCT * FROM symbols
    WHERE Stock_Symbol IS NOT NULL AND Stock_Symbol NOT IN ('', 'N/A')
)
SELECT s.Company_Name, s.Company_ID, s.Stock_Symbol, k.Date, abs(k.adjusted_close) AS Stock_price,
       k.volume AS Volume, s.Stock_Region, s.Stock_Currency
FROM s JOIN k ON s.Stock_Symbol = k.Stock_Symbol
WHERE k.bar_rank <= 100 AND k.adjusted_close IS NOT NULL AND k.volume IS NOT NULL
