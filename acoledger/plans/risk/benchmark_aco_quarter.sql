-- uses: risk_cap_by_type, risk_growth_scenario, risk_beside_settlement
SELECT *,
       row_number() OVER (PARTITION BY aco_id, performance_year ORDER BY quarter_num DESC, period DESC) = 1
           AS is_current_projection
FROM projected_savings_current
NATURAL JOIN risk_cap_single_factor
NATURAL JOIN risk_cap_by_type
NATURAL JOIN risk_growth_scenario
NATURAL JOIN risk_beside_settlement
NATURAL JOIN (
    SELECT aco_id, performance_year, period,
           COLUMNS('^(esrd|disabled|aged_dual|aged_non_dual)_(.*)') AS "\2_\1"
    FROM (
        PIVOT quarter_cohorts ON enrollment_type IN ('esrd', 'disabled', 'aged_dual', 'aged_non_dual')
        USING max(assigned_scored_member_months) AS assigned_scored_member_months,
              max(py_mean_risk_score) AS py_mean_risk_score, max(by3_risk_score) AS by3_risk_score,
              max(risk_ratio) AS risk_ratio, max(risk_ratio_weight) AS risk_ratio_weight
        GROUP BY aco_id, performance_year, period
    )
)
NATURAL LEFT JOIN (
    SELECT aco_id, {year:year_month[:4]} AS performance_year,
           CASE avg((risk_score_source = 'assignment_list_type_score')::INTEGER)
               WHEN 1 THEN 'by3_year_scores' WHEN 0 THEN 'performance_year_scores' ELSE 'mixed'
           END AS py_risk_score_basis
    FROM member_month_risk WHERE risk_score IS NOT NULL AND enrollment_type IS NOT NULL GROUP BY ALL
)
