-- uses: assignment_packages, id_to_person, best_assignment_rows
WITH listed AS (
    SELECT DISTINCT aco_id, bene_member_month AS year_month, file_name, current_bene_mbi_id AS bene_mbi_id
    FROM assignment_months
    WHERE current_bene_mbi_id IS NOT NULL
      AND regexp_full_match(bene_member_month, '[0-9]{4}(0[1-9]|1[0-2])')
), offered AS (
    SELECT *, count(*) OVER (PARTITION BY aco_id, year_month) AS file_count,
           CASE WHEN file_name LIKE '%.AALR.Y%' THEN 1
                WHEN regexp_matches(file_name, '\.QALR\.[0-9]{4}Q4') THEN 2
                WHEN regexp_matches(file_name, '\.QALR\.[0-9]{4}Q3') THEN 3
                WHEN regexp_matches(file_name, '\.QALR\.[0-9]{4}Q2') THEN 4
                WHEN regexp_matches(file_name, '\.QALR\.[0-9]{4}Q1') THEN 5
                WHEN file_name LIKE '%.AALR.%' THEN 6 ELSE 7 END AS kind
    FROM (SELECT DISTINCT aco_id, year_month, file_name FROM listed)
    JOIN assignment_packages USING (aco_id, file_name)
), governing AS (
    SELECT DISTINCT ON (aco_id, year_month) * FROM offered
    ORDER BY package_year NULLS LAST, kind, file_name DESC
), enrolled AS (
    SELECT aco_id, year_month, list_distinct(list(person_id)) AS people,
           count(*) FILTER (person_id IS NULL) AS unresolved_ids
    FROM listed SEMI JOIN governing USING (aco_id, year_month, file_name)
    LEFT JOIN id_to_person USING (bene_mbi_id)
    GROUP BY ALL
), assigned AS (
    SELECT aco_id, year_month, list(person_id) AS people FROM best_assignment_rows
    WHERE is_assigned GROUP BY ALL
)
SELECT aco_id, year_month, file_count, file_name AS governing_file_name,
       ['benchmark_year', 'Q4', 'Q3', 'Q2', 'Q1', 'initial', 'other'][kind] AS list_kind,
       report_year IS DISTINCT FROM year_month[:4]::INT AS is_off_year,
       len(e.people) AS enrolled_persons, unresolved_ids,
       coalesce(len(a.people), 0) AS assigned_persons,
       len(list_distinct(list_concat(e.people, a.people))) - assigned_persons AS enrolled_only,
       len(list_distinct(list_concat(e.people, a.people))) - enrolled_persons AS assigned_only
FROM governing
JOIN enrolled e USING (aco_id, year_month)
LEFT JOIN assigned a USING (aco_id, year_month)
