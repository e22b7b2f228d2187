-- uses: member_month_benchmark
SELECT CASE grouping(aco_id, enrollment_type) WHEN 0 THEN 'cohort' WHEN 1 THEN 'aco' ELSE 'year' END AS grain,
       performance_year, aco_id, enrollment_type,
       count(*) AS member_month_count, count(DISTINCT person_id) AS person_count,
       sum(medical_paid) AS medical_paid, avg(medical_paid) AS medical_pmpm, sum(COLUMNS('^variance_to'))
FROM member_month_benchmark WHERE is_assigned AND has_benchmark
GROUP BY performance_year, ROLLUP (aco_id, enrollment_type)
