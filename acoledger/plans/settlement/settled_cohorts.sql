-- uses: preferred_fields
SELECT aco_id, performance_year, enrollment_type,
       max(number::DOUBLE) FILTER (field = 'updated_benchmark_' || enrollment_type) AS benchmark,
       max(number::DOUBLE) FILTER (field LIKE 'updated_benchmark_beneficiary%') AS proportion,
       max(number::DOUBLE) FILTER (field LIKE 'assigned_beneficiary_proportion%') AS assigned_proportion,
       max(number::DOUBLE) FILTER (field LIKE 'per_capita_expenditure%') AS spending,
       max(number::DOUBLE) FILTER (field LIKE 'capped_risk_ratio%') AS capped_ratio,
       max(number::DOUBLE) FILTER (field LIKE 'three_way_update_factor%') AS update_factor,
       max(number::DOUBLE) FILTER (field LIKE 'historical_benchmark%') AS historical
FROM preferred_fields WHERE table_code IN ('2', '3') AND enrollment_type <> 'total'
GROUP BY ALL
