-- uses: projected_savings_current, projected_benchmark_by_type_current, member_month_risk
-- uses: baseline_risk_scores
SELECT aco_id, performance_year, period, benchmark_submission_id, enrollment_type,
       assigned_scored_member_months, py_mean_risk_score, by3_risk_score,
       py_mean_risk_score / nullif(by3_risk_score, 0) AS risk_ratio,
       person_years * historical_benchmark_expenditure
           / nullif(sum(person_years * historical_benchmark_expenditure) OVER quarter_rows, 0)
           AS risk_ratio_weight,
       enrollment_proportion * projected_updated_benchmark_expenditure AS dollars,
       projected_updated_benchmark_expenditure_pmpm AS monthly_rate,
       by3_national_mean_risk_score / nullif(by1_national_mean_risk_score, 0) AS national_change
FROM projected_benchmark_by_type_current
SEMI JOIN projected_savings_current USING (aco_id, performance_year, period)
LEFT JOIN (
    SELECT aco_id, {year:year_month[:4]} AS performance_year, enrollment_type,
           count(*) AS assigned_scored_member_months, avg(risk_score) AS py_mean_risk_score
    FROM member_month_risk WHERE is_assigned AND risk_score IS NOT NULL GROUP BY ALL
) USING (aco_id, performance_year, enrollment_type)
LEFT JOIN (SELECT *, submission_id AS benchmark_submission_id FROM baseline_risk_scores)
    USING (aco_id, performance_year, benchmark_submission_id, enrollment_type)
WINDOW quarter_rows AS (PARTITION BY aco_id, performance_year, period)
