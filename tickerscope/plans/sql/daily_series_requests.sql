-- One compact daily-series query per distinct valid ticker, with its company count.
SELECT Stock_Symbol,
       'function=TIME_SERIES_DAILY_ADJUSTED&symbol=' || url_encode(Stock_Symbol) || '&outputsize=compact' AS query,
       count(DISTINCT Company_ID) AS n_companies
FROM symbols
WHERE Stock_Symbol IS NOT NULL AND Stock_Symbol NOT IN ('', 'N/A')
GROUP BY Stock_Symbol
