WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^ \t-\r]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', ''),
                  if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), kinds AS (
    SELECT *, count(*) AS n FROM judged GROUP BY ALL
), letters(letter) AS (
    VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS sequence, unnest(range(1, 6)) AS step
    FROM letters a
    JOIN letters b ON b.letter <> a.letter
    JOIN letters c ON c.letter NOT IN (a.letter, b.letter)
    JOIN letters d ON d.letter NOT IN (a.letter, b.letter, c.letter)
    JOIN letters e ON e.letter NOT IN (a.letter, b.letter, c.letter, d.letter)
), walked AS (
    SELECT *, sequence[step] AS filter_name,
           coalesce(list_position([contains(fails, letter) FOR letter IN sequence], true), 6) AS leaves
    FROM (SELECT *, unnest((SELECT list(orders) FROM orders), max_depth := 2) FROM kinds)
), counted AS (
    SELECT part, array_to_string(sequence, '') AS filter_order, step, filter_name,
           sum(if(leaves > step, n, 0))::BIGINT AS kept,
           sum(if(leaves = step, n, 0))::BIGINT AS removed,
           sum(if(leaves < step AND contains(fails, filter_name), n, 0))::BIGINT AS redundant,
           sum(if(fails = filter_name, n, 0))::BIGINT AS unique_fails,
           sum(if(leaves = step AND is_good, n, 0))::BIGINT AS good_lost,
           sum(if(leaves = step AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM walked GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley FROM counted
