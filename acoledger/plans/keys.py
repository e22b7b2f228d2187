"""Key columns shared by several tables, and salting settings for skewed joins."""

from acoledger.operators.joins import SaltSpec

ACO_YEAR_KEY = ("aco_id", "performance_year")
QUARTER_KEY = (*ACO_YEAR_KEY, "period")

# Identifies a quarterly report paired with one benchmark delivery.
PAIRING_KEY = (*QUARTER_KEY, "benchmark_submission_id")

# Identifies one version of a workbook. Sorting descending by these columns puts the latest first.
DELIVERY_KEY = ("file_date", "submission_id", "file_path")

# person_id comes first because Spark sorts fastest with a high-cardinality leading key.
ACO_PERSON_KEY = ("person_id", "aco_id")
MEMBER_KEY = (*ACO_PERSON_KEY, "data_source")
MEMBER_MONTH_KEY = (*MEMBER_KEY, "year_month")

# Salt in blocks: adjacent rows share labels and compress much better when kept together.
SHEET_ROW_SALT = SaltSpec("row_num DIV 256")
PERSON_SALT = SaltSpec("person_id", 32)
MBI_SALT = SaltSpec("bene_mbi_id", 32)
