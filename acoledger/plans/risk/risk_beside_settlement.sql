-- uses: risk_cap_single_factor, settlement_risk_ratio
WITH cohorts AS (
    SELECT aco_id, performance_year, period, enrollment_type,
           c.risk_score_weight AS weight, c.py_cms_hcc_risk_score AS score, c.uncapped_risk_ratio AS growth,
           c.py_demographic_risk_score AS demographic, c.demographic_risk_ratio AS demographic_growth,
           c.final_risk_ratio AS final_growth, q.risk_ratio AS projected,
           p.uncapped_risk_ratio::DOUBLE AS printed, p.risk_score_weight::DOUBLE AS printed_weight
    FROM quarter_cohorts q
    LEFT JOIN settlement_risk_ratio c USING (aco_id, performance_year, enrollment_type)
    LEFT JOIN settlement_risk p USING (aco_id, performance_year, enrollment_type)
)
SELECT aco_id, performance_year, period,
       COLUMNS('^(esrd|disabled|aged_dual|aged_non_dual)_(.*)') AS "settlement_\2_\1",
       hcc_mean AS settlement_aggregate_risk_ratio,
       demographic_mean AS settlement_aggregate_demographic_risk_ratio,
       ceiling AS settlement_aggregate_cap, binds AS settlement_is_cap_binding,
       printed_mean AS settlement_weighted_uncapped_risk_ratio,
       printed_mean - aggregate_risk_ratio AS settlement_weighted_uncapped_risk_ratio_difference
FROM (
    PIVOT cohorts ON enrollment_type IN ('esrd', 'disabled', 'aged_dual', 'aged_non_dual')
    USING max(weight) AS risk_score_weight, max(score) AS py_risk_score, max(growth) AS risk_ratio,
          max(demographic) AS py_demographic_risk_score,
          max(demographic_growth) AS demographic_risk_ratio, max(final_growth) AS final_risk_ratio,
          max(printed) AS uncapped_risk_ratio, max(printed - projected) AS uncapped_risk_ratio_difference
    GROUP BY aco_id, performance_year, period
)
JOIN (
    SELECT aco_id, performance_year, period, {sum_of_four:printed_weight * printed} AS printed_mean
    FROM cohorts GROUP BY ALL
) USING (aco_id, performance_year, period)
JOIN risk_cap_single_factor USING (aco_id, performance_year, period)
LEFT JOIN (
    SELECT DISTINCT aco_id, performance_year, aggregate_uncapped_risk_ratio AS hcc_mean,
           aggregate_demographic_risk_ratio AS demographic_mean, aggregate_cap AS ceiling,
           is_cap_binding AS binds
    FROM settlement_risk_ratio
) USING (aco_id, performance_year)
