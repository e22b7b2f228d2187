-- uses: projected_benchmark_by_type, minimum_savings_rate
SELECT pair.* EXCLUDE (benchmark_file_path, quarterly_file_path, annual_file_path),
       msr.* EXCLUDE (aco_id, performance_year, period),
       p AS mean_projected_updated_benchmark, p IS NOT NULL AS is_calculable,
       q AS aco_expenditure_per_capita, q < p AS expenditures_below_benchmark,
       (p - q) / nullif(p, 0) AS projected_savings_percentage,
       CASE WHEN projected_savings_percentage + estimated_msr IS NULL THEN NULL
            WHEN projected_savings_percentage <= 0 THEN 'no_savings'
            ELSE if(projected_savings_percentage > estimated_msr, 'above_msr', 'below_msr')
       END AS savings_status,
       savings_status = 'above_msr' AS savings_exceeds_msr,
       o.* EXCLUDE (aco_id, performance_year), o.aco_id IS NOT NULL AS is_settled,
       1 - settlement_per_capita_expenditure / nullif(settlement_updated_benchmark, 0)
           AS settlement_savings_percentage,
       settlement_savings_percentage - projected_savings_percentage
           AS settlement_savings_percentage_difference
FROM benchmark_pairings pair
JOIN minimum_savings_rate msr USING (aco_id, performance_year, period)
JOIN (
    SELECT aco_id, performance_year, period, benchmark_submission_id,
           {sum_of_four:enrollment_proportion * projected_updated_benchmark_expenditure} AS p
    FROM projected_benchmark_by_type GROUP BY ALL
) USING (aco_id, performance_year, period, benchmark_submission_id)
LEFT JOIN (
    SELECT file_path AS quarterly_file_path, max(value_numeric)::DOUBLE AS q
    FROM expenditures_quarterly
    WHERE (metric, column_variant, enrollment_type)
        = ('total_expenditures_per_capita', 'aco_specific', 'total')
    GROUP BY ALL
) USING (quarterly_file_path)
LEFT JOIN (
    SELECT aco_id, performance_year,
           COLUMNS('^(submission_id|savings_or_losses_realized)$') AS "settlement_\1",
           COLUMNS('^(updated_benchmark|per_capita_expenditure|total_savings|total_losses)$')::DOUBLE
               AS "settlement_\1",
           COLUMNS('^(minimum_savings_rate|final_sharing_rate|shared_savings)$')::DOUBLE
               AS "settlement_\1",
           COLUMNS('^(.*earned_performance_payment|payment_due_to_cms)$')::DOUBLE AS "settlement_\1"
    FROM settlement_outcome
) o USING (aco_id, performance_year)
