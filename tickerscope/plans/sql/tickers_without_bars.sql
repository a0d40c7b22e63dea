-- Valid map tickers without any bar, whether still listed, and their company count.
SELECT s.Stock_Symbol, s.Stock_Symbol IN (SELECT Stock_Symbol FROM listings) AS listed,
       count(DISTINCT s.Company_ID) AS n_companies
FROM symbols s
WHERE s.Stock_Symbol IS NOT NULL AND s.Stock_Symbol NOT IN ('', 'N/A')
  AND s.Stock_Symbol NOT IN (SELECT Stock_Symbol FROM bars)
GROUP BY s.Stock_Symbol
