-- Readings and rules as one labelled text stream.
SELECT 'reading' AS origin, seq AS ref, CAST(vc AS VARCHAR) AS text FROM readings
UNION ALL SELECT 'rule', rule_seq, value FROM thresholds
