-- uses: projected_savings_current
WITH points AS (
    SELECT *, projected_savings_percentage AS x, settlement_savings_percentage AS y
    FROM projected_savings_current WHERE quarter_num IS NOT NULL AND x IS NOT NULL
)
SELECT aco_id, performance_year, period, quarter_num, projected_savings_percentage,
       coalesce(n, 0) AS training_rows, mean_y + slope * (x - mean_x) AS forecast_savings_percentage
FROM points
LEFT JOIN (
    SELECT quarter_num, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
           if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope
    FROM points WHERE y IS NOT NULL GROUP BY ALL
) USING (quarter_num)
WHERE NOT is_settled
