-- uses: stage_mbi_xref
WITH RECURSIVE successors AS (
    SELECT DISTINCT ON (old_id) old_id, new_id
    FROM (
        SELECT prvs_num AS old_id, crnt_num AS new_id, true AS from_claims FROM claims_mbi_xref
        UNION ALL BY NAME
        SELECT previous_bene_mbi AS old_id, current_bene_mbi AS new_id, * FROM stage_mbi_xref
    )
    WHERE old_id <> new_id
    ORDER BY from_claims, performance_year DESC, report_month DESC, file_date DESC, file_path DESC, new_id DESC
),
walks AS (
    SELECT [old_id] AS visited, new_id AS reached FROM successors
    UNION ALL
    SELECT list_append(visited, reached), new_id
    FROM walks JOIN successors ON old_id = reached WHERE NOT list_contains(visited, reached)
)
SELECT visited[1] AS previous_mbi, list_contains(visited, reached) AS is_cyclic,
       if(is_cyclic, NULL, reached) AS final_mbi, if(is_cyclic, NULL, len(visited))::INTEGER AS hops,
       NOT is_cyclic AND reached IN (SELECT person_id FROM member_months) AS is_known_person
FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY visited[1])
