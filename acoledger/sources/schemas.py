"""Declared schemas of the raw tables, as ordered mappings of column name to SQL type."""

from collections.abc import Mapping

from acoledger.functions.cohorts import COHORT_ABBREVIATIONS

Schema = Mapping[str, str]

MONTHS = range(1, 13)
MONTHLY_FLAG_COLUMNS = tuple(f"enrollflag{month}" for month in MONTHS)
MONTHLY_SCORE_COLUMNS = tuple(f"bene_rsk_r_scre_{month:02d}" for month in MONTHS)
COHORT_SCORE_COLUMNS = tuple(
    f"{short}_score" for short in COHORT_ABBREVIATIONS.values()
)
DEMOGRAPHIC_SCORE_COLUMNS = tuple(f"dem_{column}" for column in COHORT_SCORE_COLUMNS)

# The numbered tables of the benchmark, annual and quarterly workbooks. Each workbook
# also has a parameters sheet.
_WORKBOOK_TABLES = {
    "bnmrk": ("1", "1a", "1b", "1c", "2", "3", "4", "5", "6"),
    "aexpu": ("1", "1a", "3", "4", "4a"),
    "qexpu": ("1", "2", "3"),
}
WORKBOOK_SHEETS = tuple(
    f"{family}_{sheet}"
    for family, tables in _WORKBOOK_TABLES.items()
    for sheet in (*(f"table_{table}" for table in tables), "parameters")
)

# The sheets of the settlement workbook, with the code that the payer prints on each.
SETTLEMENT_SHEETS = {
    f"stlmt_table_{code.lower()}": code for code in ("1", "2", "3", "A1", "A2")
}

SHEETS_BY_FEED = {
    "workbook_cells": WORKBOOK_SHEETS,
    "settlement_cells": tuple(SETTLEMENT_SHEETS),
}

# A preliminary benchmark has no Table 6, and only some years have the COVID-19 tables.
OPTIONAL_SHEETS = ("bnmrk_table_6", "aexpu_table_1a", "aexpu_table_4a")


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "STRING")


_FILE_METADATA_SCHEMA = _string_columns("file_path directory_name file_name file_date")

SCHEMAS: dict[str, Schema] = {
    "workbook_cells": {
        **_string_columns("aco_id sheet"),
        "row_num": "BIGINT",
        **_string_columns("group_label section_code section_label row_label"),
        **_string_columns("column_group_label column_label value_text"),
        **_FILE_METADATA_SCHEMA,
        **_string_columns("performance_year benchmark_year submission_id period"),
    },
    "settlement_cells": {
        **_string_columns("aco_id sheet"),
        "row_num": "BIGINT",
        **_string_columns(
            "block_label group_label section_code section_label row_label row_kind"
        ),
        **_string_columns("column_group_label column_code column_label value_text"),
        **_FILE_METADATA_SCHEMA,
        **_string_columns("performance_year submission_id period"),
        "is_embargoed": "BOOLEAN",
    },
    "aco_agreements": {
        "aco_id": "STRING",
        "performance_year": "INT",
        "msr_type": "STRING",
        "fixed_msr_rate": "DECIMAL(38,10)",
        **_string_columns("aco_track acpt_performance_year_label"),
    },
    "assignment_months": {
        **_string_columns("aco_id current_bene_mbi_id bene_member_month"),
        **dict.fromkeys(("enroll_flag", "assignment_type", "new_enrollee"), "INT"),
        "hcc_version": "STRING",
        **dict.fromkeys(COHORT_SCORE_COLUMNS + MONTHLY_SCORE_COLUMNS, "DOUBLE"),
        "file_name": "STRING",
        "file_date": "DATE",
    },
    "member_months": {
        "member_month_id": "BIGINT",
        **_string_columns(
            "aco_id member_month_sk person_id data_source patient_source_key"
        ),
        **_string_columns("plan_name year_month year_nbr"),
        **dict.fromkeys(("total_paid", "medical_paid"), "DECIMAL(38,2)"),
    },
    "eligibility_spans": {
        **_string_columns("person_id data_source"),
        **dict.fromkeys(("enrollment_start_date", "enrollment_end_date"), "DATE"),
        **_string_columns(
            "medicare_status_code original_reason_entitlement_code dual_status_code"
        ),
    },
    "claims_mbi_xref": _string_columns("prvs_num crnt_num"),
    "exclusion_mbi_xref": {
        **_string_columns(
            "performance_year report_month current_bene_mbi previous_bene_mbi"
        ),
        **_string_columns(
            "previous_identifier_effective_date previous_identifier_obsolete_date"
        ),
        **_FILE_METADATA_SCHEMA,
    },
    "settlement_population": {
        **_string_columns("aco_id performance_year delivery_id"),
        "is_latest_delivery": "BOOLEAN",
        "bene_mbi_id": "STRING",
        **dict.fromkeys(MONTHLY_FLAG_COLUMNS, "INT"),
        **dict.fromkeys(MONTHLY_SCORE_COLUMNS + DEMOGRAPHIC_SCORE_COLUMNS, "DOUBLE"),
    },
    "beneficiary_exclusions": {
        **_string_columns(
            "mbi hicn firstname middlename lastname dob gender beneexcreasons"
        ),
        **_string_columns("headercode filecreationdate performanceyear reportmonth"),
        **_FILE_METADATA_SCHEMA,
    },
    "non_claims_payments": {
        **_string_columns("mbi hicn fname mi lname sex dob progid"),
        **_string_columns("pymttype payamt pymtstdt pymtenddt pymtdt pymtfinal"),
        **_FILE_METADATA_SCHEMA,
    },
}

# A sheet that comes as a table of its own has the columns of its cell table, except its name.
SHEET_SCHEMAS: dict[str, Schema] = {
    sheet: {column: kind for column, kind in SCHEMAS[feed].items() if column != "sheet"}
    for feed, sheets in SHEETS_BY_FEED.items()
    for sheet in sheets
}

# Feeds whose columns the payer changes from year to year. They keep the columns they bring.
QUALITY_FEEDS = (
    "quality_rosters",
    "mcqm_beneficiaries",
    *(f"mcqm_{measure}ssp" for measure in ("dm_001", "bcs_112", "dep_134", "htn_236")),
)
PASSTHROUGH_FEEDS = (
    "participants_list",
    "provider_and_supplier_list",
    "baip_beneficiary_advanced_investment_payment",
    "beur_beneficiary_expenditure_utilization_report",
    *(
        f"shadow_bundles_{part}"
        for part in ("dm", "epi", "hh", "hs", "ip", "opl", "pb", "sn")
    ),
)


def to_ddl(schema: Schema) -> str:
    """A schema in the form that readers and ``CREATE TABLE`` take."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
