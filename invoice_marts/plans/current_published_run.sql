-- The newest complete committed publication run.
WITH runs AS (
    SELECT run_id,
        BOOL_OR(status = 'failed') AS any_failed,
        BOOL_OR(status = 'writing' OR committed_at IS NULL) AS any_in_progress,
        BOOL_AND(status = 'committed' AND committed_at IS NOT NULL) AS all_committed,
        COUNT(DISTINCT report_name) FILTER (WHERE report_name IN ('kpi_summary', 'monthly_sales', 'product_performance', 'country_performance', 'customer_monthly', 'data_quality_summary') AND row_count IS NOT NULL) AS report_count,
        MAX(committed_at) AS committed_at,
        MAX(written_at) AS last_written_at
    FROM (SELECT DISTINCT * FROM publish_runs)
    GROUP BY run_id
), newest AS (
    SELECT run_id, committed_at, report_count FROM runs
    WHERE all_committed AND report_count = 6
    ORDER BY committed_at DESC, run_id DESC
    LIMIT 1
)
SELECT * FROM newest
