-- uses: quarter_cohorts
SELECT *, 0.03::DOUBLE AS risk_score_cap, 1.03::DOUBLE AS cap_upper_bound,
       aggregate_risk_ratio > 1.03 AS is_cap_binding,
       CASE is_cap_binding WHEN true THEN 1.03 / aggregate_risk_ratio WHEN false THEN 1 END AS cap_factor,
       risk_adjusted_benchmark_uncapped * cap_factor AS risk_adjusted_benchmark,
       risk_adjusted_benchmark / 12 AS risk_adjusted_benchmark_pmpm
FROM (
    SELECT aco_id, performance_year, period,
           {sum_of_four:risk_ratio_weight * risk_ratio} AS aggregate_risk_ratio,
           {sum_of_four:dollars * risk_ratio} AS risk_adjusted_benchmark_uncapped
    FROM quarter_cohorts GROUP BY ALL
)
