WITH RECURSIVE links AS (
    SELECT unnest([a, b]) AS a, unnest([b, a]) AS b
    FROM (
        SELECT prvs_num AS a, crnt_num AS b FROM claims_mbi_xref
        UNION SELECT previous_bene_mbi, current_bene_mbi FROM exclusion_mbi_xref
    ) pairs
    WHERE pairs.a IS NOT NULL AND pairs.b IS NOT NULL
),
reachable AS (
    SELECT DISTINCT a AS mbi, a AS other FROM links
    UNION SELECT mbi, b FROM reachable JOIN links ON a = other
)
SELECT mbi, min(other) AS group_id, count(*) AS group_size,
       count(*) FILTER (other IN (SELECT person_id FROM member_months)) AS known_person_count
FROM reachable GROUP BY mbi
