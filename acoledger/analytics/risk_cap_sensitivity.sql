-- uses: benchmark_aco_quarter
SELECT aco_id, performance_year, cap_percent, binds AS is_cap_binding, factor AS cap_factor,
       sum(dollars * risk_ratio * factor) AS risk_adjusted_benchmark,
       sum(dollars * CASE binds WHEN true THEN least(risk_ratio, ceiling) WHEN false THEN risk_ratio END)
           AS risk_adjusted_benchmark_cms,
       1 - max(spending) / nullif(sum(dollars * risk_ratio * factor), 0) AS risk_adjusted_savings_percentage
FROM (
    SELECT aco_id, performance_year, period, cap_percent, aco_expenditure_per_capita AS spending,
           1 + cap_percent / 100 AS ceiling, aggregate_risk_ratio > ceiling AS binds,
           CASE binds WHEN true THEN ceiling / aggregate_risk_ratio WHEN false THEN 1 END AS factor
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS cap_percent FROM benchmark_aco_quarter)
    WHERE is_current_projection
) JOIN quarter_cohorts USING (aco_id, performance_year, period)
GROUP BY ALL
