-- uses: risk_cap_single_factor
SELECT aco_id, performance_year, period, by3_calendar_year,
       if(aggregate_risk_ratio IS NULL, NULL, growth) AS national_growth_projected,
       national_growth_projected + 0.03 AS cap_upper_bound_scenario,
       aggregate_risk_ratio > cap_upper_bound_scenario AS is_cap_binding_scenario,
       CASE is_cap_binding_scenario WHEN true THEN cap_upper_bound_scenario / aggregate_risk_ratio
                                    WHEN false THEN 1 END AS cap_factor_scenario
FROM risk_cap_single_factor
JOIN (
    SELECT aco_id, performance_year, period, by3_calendar_year,
           {sum_of_four:risk_ratio_weight * pow(if(national_change > 0, national_change, NULL),
                                                (performance_year - by3_calendar_year) / 2)} AS growth
    FROM quarter_cohorts
    LEFT JOIN (
        SELECT DISTINCT aco_id, performance_year, submission_id AS benchmark_submission_id, by3_calendar_year
        FROM baseline_risk_scores
    ) USING (aco_id, performance_year, benchmark_submission_id)
    GROUP BY ALL
) USING (aco_id, performance_year, period)
