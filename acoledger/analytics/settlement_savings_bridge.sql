-- uses: projected_savings_current, projected_benchmark_by_type_current, settled_cohorts
WITH terms AS (
    SELECT aco_id, performance_year, period, step_number,
           if(step_number >= 1, historical, historical_benchmark_expenditure)
           * if(step_number >= 2, capped_ratio, 1)
           * if(step_number >= 3, update_factor, three_way_blended_update_factor)
           * if(step_number >= 4, proportion, enrollment_proportion) AS term
    FROM (SELECT *, unnest(range(7)) AS step_number FROM projected_benchmark_by_type_current)
    LEFT JOIN settled_cohorts USING (aco_id, performance_year, enrollment_type)
),
steps AS (
    SELECT aco_id, performance_year, period, step_number,
           ['projected', 'history', 'risk', 'update_factor', 'cohort_mix', 'spending', 'residual']
               [step_number + 1] AS step_name,
           if(step_number = 6, settlement_updated_benchmark, summed) AS benchmark_per_capita,
           if(step_number >= 5, settlement_per_capita_expenditure, aco_expenditure_per_capita)
               AS expenditure_per_capita,
           (benchmark_per_capita - expenditure_per_capita) / nullif(benchmark_per_capita, 0)
               AS savings_percentage
    FROM projected_savings_current
    JOIN (
        SELECT aco_id, performance_year, period, step_number,
               if(count(term) = 4, sum(term), NULL) AS summed
        FROM terms GROUP BY ALL
    ) USING (aco_id, performance_year, period)
    WHERE is_settled
)
SELECT *, round(savings_percentage - lag(savings_percentage) OVER (
           PARTITION BY aco_id, performance_year, period ORDER BY step_number), 8) AS effect
FROM steps
