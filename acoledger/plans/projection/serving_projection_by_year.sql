-- uses: projected_savings_current
SELECT performance_year, aco_id, period, benchmark_submission_id, aco_count,
       mean_projected_updated_benchmark_pmpm AS flat_benchmark_pmpm,
       if(aco_count > 1, 'warn', NULL) AS severity,
       coalesce(months, 0) AS member_month_count,
       member_month_count * flat_benchmark_pmpm AS flat_benchmark_total
FROM (
    SELECT DISTINCT ON (performance_year) *,
           count(DISTINCT aco_id) OVER (PARTITION BY performance_year) AS aco_count
    FROM projected_savings_current ORDER BY quarter_num DESC NULLS LAST, aco_id, period DESC
)
LEFT JOIN (
    SELECT {year:year_nbr} AS performance_year, count(*) AS months FROM member_months GROUP BY ALL
) USING (performance_year)
