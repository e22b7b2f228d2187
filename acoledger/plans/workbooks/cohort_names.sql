SELECT * FROM (VALUES
    ('esrd', 'ESRD', 1), ('disabled', 'Disabled', 2), ('aged_dual', 'Aged/Dual', 3),
    ('aged_non_dual', 'Aged/Non-Dual', 4), ('aged_disabled', 'Aged/Disabled', 5),
    ('total', 'Total', 9), ('unmapped', 'Unmapped', 99)
) AS names (enrollment_type, enrollment_type_label, enrollment_type_sort)
