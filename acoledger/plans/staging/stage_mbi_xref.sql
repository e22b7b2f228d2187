SELECT * REPLACE (
    {compact_day:previous_identifier_effective_date} AS previous_identifier_effective_date,
    {compact_day:previous_identifier_obsolete_date} AS previous_identifier_obsolete_date,
    {day:file_date} AS file_date)
FROM exclusion_mbi_xref
