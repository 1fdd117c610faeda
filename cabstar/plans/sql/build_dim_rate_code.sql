SELECT * FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
                      (5, 'Negotiated fare'), (6, 'Group ride'), (-1, 'Unknown Rate Code')) AS s(rate_code_id, rate_code_name)
UNION ALL
SELECT DISTINCT CAST(round_even(ratecodeid, 0) AS INTEGER), 'Unknown Rate Code'
FROM staged_yellow
WHERE ratecodeid IS NOT NULL AND CAST(round_even(ratecodeid, 0) AS INTEGER) NOT IN (-1, 1, 2, 3, 4, 5, 6)
