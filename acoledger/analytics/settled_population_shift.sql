-- uses: best_assignment_rows, settlement_member_month_risk
WITH settled AS (
    FROM settlement_member_month_risk WHERE performance_year IS NOT NULL AND person_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY aco_id, person_id, year_month
        ORDER BY mbi_crosswalk_source <> 'direct', bene_mbi_id, enroll_flag DESC, risk_score DESC) = 1
),
covered AS (
    SELECT DISTINCT aco_id, performance_year, printf('%04d%02d', performance_year, month) AS year_month
    FROM settlement_member_month_risk, range(1, 13) months(month) WHERE performance_year IS NOT NULL
),
listed AS (
    SELECT *, coalesce({flag_cohort:enroll_flag}, 'untyped') AS cohort
    FROM best_assignment_rows JOIN covered USING (aco_id, year_month) WHERE is_assigned
)
SELECT aco_id, performance_year, coalesce(cohort, 'absent') AS listed_type,
       coalesce(enrollment_type, 'absent') AS settled_type,
       count(*) AS person_month_count, count(DISTINCT person_id) AS person_count,
       avg(l.risk_score) AS listed_mean_risk_score, avg(s.risk_score) AS settled_mean_risk_score,
       sum(s.risk_score) FILTER (l.risk_score IS NOT NULL)
           / nullif(sum(l.risk_score) FILTER (s.risk_score IS NOT NULL), 0) AS score_ratio
FROM listed l FULL JOIN settled s USING (aco_id, performance_year, person_id, year_month)
GROUP BY ALL
