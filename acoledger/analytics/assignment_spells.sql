-- uses: member_month_risk
WITH months AS (
    SELECT *, year_month[:4]::INTEGER * 12 + year_month[5:]::INTEGER AS n,
           n - row_number() OVER (PARTITION BY aco_id, person_id, data_source, enrollment_type ORDER BY n)
               AS island
    FROM member_month_risk WHERE is_assigned AND regexp_full_match(year_month, '\d{4}(0[1-9]|1[0-2])')
)
SELECT aco_id, person_id, data_source, enrollment_type, min(year_month) AS first_month,
       max(year_month) AS last_month, count(*) AS month_count, avg(risk_score) AS mean_risk_score,
       CASE min(n) - lag(max(n)) OVER (PARTITION BY aco_id, person_id, data_source ORDER BY min(n)) = 1
           WHEN true THEN 'cohort_change' WHEN false THEN 'return' ELSE 'first' END AS start_reason
FROM months GROUP BY 1, 2, 3, 4, island
