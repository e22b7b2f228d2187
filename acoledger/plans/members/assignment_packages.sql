SELECT aco_id, file_name, package_year, report_year,
       coalesce(package_year = min(package_year) OVER (PARTITION BY aco_id, report_year), false)
           AS is_pinned,
       count(*) AS row_count,
       count(*) FILTER (starts_with(bene_member_month, printf('%04d', report_year))) AS own_year_rows
FROM (
    SELECT *,
           '20' || regexp_extract(file_name, '(?s)\.D(.?.?)', 1) AS stamped,
           if(contains(file_name, '.AALR.Y'), regexp_extract(file_name, '\.AALR\.Y(.?.?.?.?)', 1),
              regexp_extract(file_name, '\.QALR\.(.?.?.?.?)', 1)) AS stated,
           {year:stamped} AS package_year,
           coalesce({year:stated}, package_year) AS report_year
    FROM assignment_months WHERE current_bene_mbi_id IS NOT NULL
)
GROUP BY 1, 2, 3, 4
