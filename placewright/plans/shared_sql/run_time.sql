TIMESTAMP '2025-03-01 00:00:00'
