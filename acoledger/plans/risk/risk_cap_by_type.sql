-- uses: risk_cap_single_factor
SELECT aco_id, performance_year, period,
       max(kept) FILTER (enrollment_type = 'esrd') AS risk_ratio_clipped_esrd,
       max(kept) FILTER (enrollment_type = 'disabled') AS risk_ratio_clipped_disabled,
       max(kept) FILTER (enrollment_type = 'aged_dual') AS risk_ratio_clipped_aged_dual,
       max(kept) FILTER (enrollment_type = 'aged_non_dual') AS risk_ratio_clipped_aged_non_dual,
       sum(dollars * kept) AS risk_adjusted_benchmark_cms,
       sum(dollars * kept) / 12 AS risk_adjusted_benchmark_cms_pmpm,
       (sum(dollars * kept) - max(risk_adjusted_benchmark)) * max(is_cap_binding::INTEGER) + 0
           AS risk_adjusted_benchmark_method_difference
FROM (
    SELECT *, CASE is_cap_binding WHEN true THEN least(risk_ratio, 1.03) WHEN false THEN risk_ratio END AS kept
    FROM quarter_cohorts JOIN risk_cap_single_factor USING (aco_id, performance_year, period)
)
GROUP BY ALL
