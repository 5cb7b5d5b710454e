-- Row counts of the six tables the refresh writes.
SELECT 'customer_master' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({customer_master})
UNION ALL SELECT 'order_lines_enriched', COUNT(*) FROM ({order_lines_enriched})
UNION ALL SELECT 'opportunity_enriched', COUNT(*) FROM ({opportunity_enriched})
UNION ALL SELECT 'customer_360', COUNT(*) FROM ({customer_360})
UNION ALL SELECT 'revenue_summary', COUNT(*) FROM ({revenue_summary})
UNION ALL SELECT 'revenue_reconciliation', COUNT(*) FROM ({revenue_reconciliation})
