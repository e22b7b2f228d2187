WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[ \t-\r]*[^ \t-\r]+|[ \t-\r]+') AS units, len(units) AS n,
           [('0x' || substr(sha256('42:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS gap,
           coalesce(array_to_string(units[high + 1:n], ''), '') AS tail,
           CASE WHEN doc_id IS NULL OR whole = '' OR regexp_matches(whole, '<[PSM]>')
                  OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(gap)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || gap
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || gap
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
