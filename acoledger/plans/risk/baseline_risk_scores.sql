-- uses: benchmark_risk_scores
SELECT aco_id, performance_year, submission_id, enrollment_type,
       max(aco_risk_score::DOUBLE) FILTER (by_label = 'BY3') AS by3_risk_score,
       max(national_mean_risk_score::DOUBLE) FILTER (by_label = 'BY1') AS by1_national_mean_risk_score,
       max(national_mean_risk_score::DOUBLE) FILTER (by_label = 'BY3') AS by3_national_mean_risk_score,
       {year:ending} AS by3_calendar_year
FROM (
    FROM benchmark_risk_scores WHERE performance_year IS NOT NULL AND by_label IN ('BY1', 'BY3')
    QUALIFY submission_rank = min(submission_rank) OVER (
        PARTITION BY aco_id, performance_year, submission_id, enrollment_type, by_label)
)
LEFT JOIN (
    SELECT DISTINCT ON (aco_id, performance_year, submission_id)
           aco_id, performance_year, submission_id, right(trim(value_text, ' '), 4) AS ending
    FROM stage_workbook_cells
    WHERE sheet = 'bnmrk_parameters' AND upper(trim(row_label, ' ')) = 'BENCHMARK YEAR 3 (BY3)'
      AND starts_with(upper(trim(group_label, ' ')), 'EXPENDITURE & RISK SCORE PERIOD')
    ORDER BY file_date DESC, file_path DESC, value_text DESC
) USING (aco_id, performance_year, submission_id)
GROUP BY ALL
