-- uses: member_month_risk
SELECT *, member_month_count / sum(member_month_count) OVER (PARTITION BY aco_id, calendar_year) AS share
FROM (
    SELECT aco_id, year_month[:4] AS calendar_year,
           CASE b.is_assigned WHEN true THEN 'assigned' WHEN false THEN 'off_year' ELSE 'unlisted' END
               AS list_status,
           m.enrollment_type_source, m.risk_score_source, m.mbi_crosswalk_source,
           count(*) AS member_month_count, count(DISTINCT person_id) AS person_count
    FROM member_month_risk m LEFT JOIN best_assignment_rows b USING (aco_id, person_id, year_month)
    GROUP BY ALL
)
