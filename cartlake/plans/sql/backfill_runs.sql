SELECT * FROM (VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP 'infinity')) AS runs (run, cutoff)
