"""Builders for small test inputs. All ACOs, people and figures in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from acoledger import Ledger, RawTables
from acoledger.sources.schemas import SCHEMAS, to_ddl
from acoledger.sources.tables import create_local_relation

ROW_LABELS = ("ESRD", "Disabled", "Aged/dual", "Aged/non-dual")
PER_CAPITA_SECTION = (
    "Total Expenditures by Assigned Beneficiary Medicare Enrollment Type"
)
PERSON_YEARS_SECTION = "Person Years by Assigned Beneficiary Medicare Enrollment Type"
NATIONAL_COLUMN = "National Assignable FFS"
ROSTER_SCHEMA = dict.fromkeys(("bene_mbi_id", "period", "file_date"), "STRING")


def make_raw_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a raw table from dictionaries, filling missing columns with null."""
    schema = {**SCHEMAS, "quality_rosters": ROSTER_SCHEMA}[name]
    return create_local_relation(
        spark, ([row.get(c) for c in schema] for row in rows), to_ddl(schema)
    )


def write_raw_layer(
    spark: SparkSession, raw_dir: Path, **tables: Iterable[Mapping]
) -> str:
    """Write the given rows as a Parquet raw layer. Unspecified tables are written empty."""
    for name in SCHEMAS:
        df = make_raw_table(spark, name, tables.get(name, ()))
        df.coalesce(1).write.parquet(str(raw_dir / f"{name}.parquet"))
    return str(raw_dir)


def make_ledger(spark: SparkSession, **tables: Iterable[Mapping]) -> Ledger:
    """Build a ledger over the given in-memory raw rows. Unspecified tables are empty."""

    class InMemoryRawTables(RawTables):
        def read(self, name: str) -> DataFrame:
            return make_raw_table(spark, name, tables.get(name, ()))

    return Ledger(InMemoryRawTables(spark, "memory"))


def collect_by_key(df: DataFrame, *key_columns: str) -> dict[object, Row]:
    """Collect rows into a dict keyed by ``key_columns``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


class WorkbookBuilder(list):
    """Fluent builder for the raw cell rows of one workbook."""

    def __init__(self, aco: str, kind: str, stamp: str, **delivery):
        super().__init__()
        path = f"/{aco}/{kind}.{delivery.get('period')}.{stamp}.xlsx"
        self.delivery = {
            "aco_id": aco,
            "performance_year": "2025",
            "submission_id": stamp,
            "file_path": path,
            "directory_name": f"/{aco}",
            "file_name": path.rsplit("/", 1)[1],
            **delivery,
        }

    def cell(
        self, sheet: str, section: str | None, row: str, column: str, value, **overrides
    ):
        location = {
            "sheet": sheet,
            "section_label": section,
            "row_label": row,
            "column_label": column,
        }
        text = None if value is None else str(value)
        self.append(
            {
                **self.delivery,
                **location,
                "row_num": len(self),
                "value_text": text,
                **overrides,
            }
        )
        return self

    def cohorts(
        self,
        sheet: str,
        section: str | None,
        column: str,
        values: Sequence,
        **overrides,
    ):
        for row, value in zip(ROW_LABELS, values):
            self.cell(sheet, section, row, column, value, **overrides)
        return self


def make_benchmark_workbook(
    aco,
    stamp="D250601",
    historical=(1000, 2000, 3000, 4000),
    trend=(1,) * 4,
    **delivery,
):
    """Build a benchmark workbook. An empty or ``None`` ``trend`` makes it preliminary."""
    file_date = f"20{stamp[1:3]}-{stamp[3:5]}-{stamp[5:7]}"
    workbook = WorkbookBuilder(
        aco, "benchmark", stamp, **{"period": stamp, "file_date": file_date, **delivery}
    )
    workbook.cohorts(
        "bnmrk_table_1", "Benchmark", "Benchmark", historical, section_code="L"
    )
    return workbook.cohorts(
        "bnmrk_table_6", "ACPT", "PY1", trend or (), section_code="F"
    )


def make_annual_workbook(aco, stamp="D250601", year=2023, national=(100,) * 4):
    dates = {
        "period": f"Y{year}",
        "benchmark_year": str(year),
        "file_date": f"{year}-12-31",
    }
    workbook = WorkbookBuilder(aco, "annual", stamp, **dates)
    return workbook.cohorts(
        "aexpu_table_1", PER_CAPITA_SECTION, NATIONAL_COLUMN, national
    )


def make_quarterly_workbook(
    aco, stamp="D250515", quarter=1, spending=2700, head_count=1000, **overrides
):
    """Build a quarterly workbook. Defaults to zero growth and cohort weights of 1:2:3:4."""
    values = {
        "national": (100,) * 4,
        "regional_base": (100,) * 4,
        "regional": (100,) * 4,
        "national_weight": (0.5,) * 4,
        "regional_weight": (0.5,) * 4,
        "person_years": (10, 20, 30, 40),
        "total_person_years": 100,
        **overrides,
    }
    workbook = WorkbookBuilder(
        aco, "quarterly", stamp, period=f"2025Q{quarter}", file_date="2025-03-31"
    )
    table_1 = "qexpu_table_1"
    table_2 = "qexpu_table_2"
    column = f"Q{quarter}"
    workbook.cell(
        table_1, None, "Total Assigned Beneficiaries", "ACO-Specific", head_count
    )
    workbook.cell(table_1, PER_CAPITA_SECTION, "Total", "ACO-Specific", spending)
    workbook.cell(
        table_1,
        PERSON_YEARS_SECTION,
        "Total",
        "ACO-Specific",
        values["total_person_years"],
    )
    workbook.cohorts(
        table_1, PERSON_YEARS_SECTION, "ACO-Specific", values["person_years"]
    )
    workbook.cohorts(table_1, PER_CAPITA_SECTION, NATIONAL_COLUMN, values["national"])
    workbook.cohorts(
        table_2,
        "Regional Expenditures ($)",
        "Benchmark Year 3",
        values["regional_base"],
    )
    workbook.cohorts(table_2, "Regional Expenditures ($)", column, values["regional"])
    workbook.cohorts(table_2, "National Weight", column, values["national_weight"])
    return workbook.cohorts(
        table_2, "Regional Weight", column, values["regional_weight"]
    )


def make_default_aco_cells(aco: str, **quarterly_overrides) -> list[dict]:
    """Build the cells of an ACO with one benchmark, one quarter and a mean benchmark of 3000."""
    return (
        make_benchmark_workbook(aco)
        + make_annual_workbook(aco)
        + make_quarterly_workbook(aco, **quarterly_overrides)
    )
