-- uses: settlement_population_stats
WITH weighted AS (
    SELECT * EXCLUDE (dollars), historical_benchmark * person_years / dollars AS risk_score_weight
    FROM settlement_population_stats
    LEFT JOIN (
        SELECT aco_id, performance_year, nullif(sum(historical_benchmark * person_years), 0) AS dollars
        FROM settlement_population_stats GROUP BY ALL
        HAVING count(*) FILTER (person_years > 0 AND historical_benchmark IS NULL) = 0
    ) USING (aco_id, performance_year)
),
years AS (
    SELECT aco_id, performance_year,
           if(bool_or(risk_score_weight > 0 AND uncapped_risk_ratio IS NULL), NULL,
              sum(risk_score_weight * uncapped_risk_ratio)) AS aggregate_uncapped_risk_ratio,
           if(bool_or(risk_score_weight > 0 AND demographic_risk_ratio IS NULL), NULL,
              sum(risk_score_weight * demographic_risk_ratio)) AS aggregate_demographic_risk_ratio
    FROM weighted GROUP BY ALL
)
SELECT *, aggregate_demographic_risk_ratio + 0.03 AS aggregate_cap,
       aggregate_uncapped_risk_ratio > aggregate_cap AS is_cap_binding,
       CASE WHEN is_cap_binding AND uncapped_risk_ratio > aggregate_cap THEN aggregate_cap
            WHEN is_cap_binding IS NOT NULL THEN uncapped_risk_ratio END AS final_risk_ratio
FROM weighted JOIN years USING (aco_id, performance_year)
