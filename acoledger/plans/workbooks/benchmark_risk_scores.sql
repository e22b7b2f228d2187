-- uses: benchmark_historical, stage_workbook_cells, cohort_names
SELECT *, submission_rank = 1 AS is_latest_submission
FROM (
    SELECT aco_id, performance_year, submission_id, file_date, file_path, enrollment_type, by_label,
           max(directory_name) AS directory_name, max(file_name) AS file_name,
           max(row_label) FILTER (side <> 'national') AS aco_row_label,
           max(value_numeric) FILTER (side = 'C') AS aco_risk_score,
           max(value_numeric) FILTER (side = 'D') AS risk_ratio_to_by3,
           max(row_label) FILTER (side = 'national') AS national_row_label,
           max(value_numeric) FILTER (side = 'national') AS national_mean_risk_score,
           dense_rank() OVER (
               PARTITION BY aco_id, performance_year
               ORDER BY file_date DESC NULLS LAST, submission_id DESC, file_path DESC
           )::INTEGER AS submission_rank
    FROM (
        SELECT *, section_code AS side FROM benchmark_historical
        WHERE section_code IN ('C', 'D') AND by_label IN ('BY1', 'BY2', 'BY3')
        UNION ALL BY NAME
        SELECT *, 'national' AS side, column_label AS by_label,
               coalesce({label_cohort:row_label}, 'unmapped') AS enrollment_type
        FROM stage_workbook_cells WHERE sheet = 'bnmrk_table_4'
    )
    GROUP BY 1, 2, 3, 4, 5, 6, 7
) JOIN cohort_names USING (enrollment_type)
