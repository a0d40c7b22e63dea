-- Distinct valid map rows whose ticker is not in the security master.
SELECT DISTINCT * FROM symbols
WHERE Stock_Symbol IS NOT NULL AND Stock_Symbol NOT IN ('', 'N/A')
  AND Stock_Symbol NOT IN (SELECT Stock_Symbol FROM listings)
