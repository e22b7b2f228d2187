-- uses: settlement_member_month_risk, settlement_risk, settlement_historical_benchmark
WITH measured AS (
    SELECT aco_id, performance_year, enrollment_type, count(*) AS months, count(risk_score) AS scored,
           avg(risk_score) AS hcc, avg(demographic_risk_score) AS demographic
    FROM settlement_member_month_risk WHERE performance_year IS NOT NULL GROUP BY ALL
),
printed AS (
    FROM settlement_risk SEMI JOIN measured USING (aco_id, performance_year)
    WHERE enrollment_type <> 'weighted_average'
)
SELECT aco_id, performance_year, enrollment_type,
       coalesce(months, 0) AS eligible_member_months, coalesce(scored, 0) AS scored_member_months,
       eligible_member_months / 12 AS person_years, historical_benchmark::DOUBLE AS historical_benchmark,
       by3_cms_hcc_risk_score::DOUBLE AS by3_cms_hcc_risk_score, hcc AS py_cms_hcc_risk_score,
       hcc / nullif(by3_cms_hcc_risk_score, 0) AS uncapped_risk_ratio,
       by3_demographic_risk_score::DOUBLE AS by3_demographic_risk_score,
       demographic AS py_demographic_risk_score,
       demographic / nullif(by3_demographic_risk_score, 0) AS demographic_risk_ratio
FROM measured
FULL JOIN printed USING (aco_id, performance_year, enrollment_type)
LEFT JOIN settlement_historical_benchmark USING (aco_id, performance_year, enrollment_type)
