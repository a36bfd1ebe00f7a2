SELECT 'bronze' AS layer, dataset, bronze_rows AS row_count FROM layer_row_counts
UNION ALL SELECT 'silver', dataset, silver_rows FROM layer_row_counts
UNION ALL SELECT 'gold', 'revenue_by_category', count(*) FROM gold_revenue_by_category
UNION ALL SELECT 'gold', 'revenue_by_region', count(*) FROM gold_revenue_by_region
UNION ALL SELECT 'gold', 'monthly_trends', count(*) FROM gold_monthly_trends
UNION ALL SELECT 'gold', 'payment_breakdown', count(*) FROM gold_payment_breakdown
