"""Tests for reading and writing tables. All edge-case strings are synthetic."""

import random
from datetime import date
from types import SimpleNamespace

import pytest

from acoledger import Ledger, Lookups, RawTables, read_lookups
from acoledger.plans.staging import queries as staging
from acoledger.plans.staging.queries import stage_payment_files
from acoledger.plans.staging.views import create_catalog_views
from acoledger.plans.workbooks.labels import COHORT_COLUMNS
from acoledger.sources.csv_files import write_csv
from acoledger.sources.delivery import SheetSpec, load_delivery
from acoledger.sources.folders import OwnFolder
from acoledger.sources.lookups import MsrBand, validate_msr_bands
from acoledger.sources.merged_table import MergedTable
from acoledger.sources.schemas import SETTLEMENT_SHEETS
from acoledger.sources.scratch import new_scratch_path
from acoledger.sources.tables import create_local_relation, register_table
from tests.support.rows import (
    make_benchmark_workbook,
    make_ledger,
    make_raw_table,
    collect_sorted_tuples,
)


def test_csv_round_trip_preserves_text(spark, tmp_path):
    rng = random.Random(6)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "é",
        "字",
        "007",
        "null",
        "'",
    ]
    texts = [None, "", "prvs_num", *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(1500)]
    rows = [(None, None), ("prvs_num", "crnt_num"), *zip(texts, reversed(texts))]
    df = create_local_relation(spark, rows, "prvs_num STRING, crnt_num STRING")
    write_csv(df, str(tmp_path / "claims_mbi_xref.csv"))
    result_df = RawTables(spark, str(tmp_path), "csv").read("claims_mbi_xref")
    assert collect_sorted_tuples(result_df) == sorted(rows, key=repr)


def test_stages_csv_feed_as_temp_view_or_catalog_view(spark, tmp_path):
    payment = {"progid": "007", "mi": "", "lname": "A\nB"}
    payments_df = make_raw_table(spark, "non_claims_payments", [payment])
    write_csv(payments_df, str(tmp_path / "non_claims_payments.csv"))
    assert collect_sorted_tuples(
        stage_payment_files(spark, str(tmp_path))
    ) == collect_sorted_tuples(payments_df)
    for _ in range(2):
        create_catalog_views(
            RawTables(spark, str(tmp_path), "csv"), "non_claims_payments", "default"
        )
    for view in ("stg_non_claims_payments", "default.stg_non_claims_payments"):
        assert collect_sorted_tuples(spark.table(view)) == collect_sorted_tuples(
            payments_df
        )


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "claims_mbi_xref.csv").write_text("crnt_num,prvs_num\nnew,old\n")
    with pytest.raises(Exception, match="header"):
        RawTables(spark, str(tmp_path), "csv").read("claims_mbi_xref").collect()


def test_catalog_tables_are_cast_to_schema_and_may_omit_aco_id(spark):
    spark.sql("CREATE DATABASE single_aco")
    columns_ddl = (
        "performance_year STRING, msr_type STRING, fixed_msr_rate INT, aco_track DATE"
    )
    agreements_df = create_local_relation(
        spark,
        [("2025", "Fixed", 0, date(2025, 1, 2), None)],
        f"{columns_ddl}, acpt_performance_year_label STRING",
    )
    agreements_df.write.saveAsTable("single_aco.aco_agreements")
    result_df = RawTables(spark, "single_aco", "catalog", aco_id="A1").read(
        "aco_agreements"
    )
    assert collect_sorted_tuples(result_df) == [
        ("A1", 2025, "Fixed", 0, "2025-01-02", None)
    ]
    with pytest.raises(ValueError, match="not an external table"):
        register_table(
            spark,
            "single_aco.aco_agreements",
            "elsewhere",
            agreements_df.schema,
            "parquet",
        )


def test_unions_per_sheet_tables_into_cell_table(spark, tmp_path):
    rows = [
        {"sheet": sheet, "value_text": f"{n},000"}
        for n, sheet in enumerate(SETTLEMENT_SHEETS)
    ]
    raw_tables = RawTables(spark, str(tmp_path), "orc")
    for row in rows:
        assert not raw_tables.has("settlement_cells")
        sheet_df = make_raw_table(spark, "settlement_cells", [row]).drop("sheet")
        sheet_df.write.orc(str(tmp_path / f"{row['sheet']}.orc"))
    expected_df = make_raw_table(spark, "settlement_cells", rows)
    assert collect_sorted_tuples(
        raw_tables.read("settlement_cells")
    ) == collect_sorted_tuples(expected_df)

    spark.sql("CREATE DATABASE per_sheet")
    create_catalog_views(raw_tables, "settlement_cells", "per_sheet")
    assert collect_sorted_tuples(
        spark.table("per_sheet.stg_stlmt_table_a1"), "value_numeric"
    ) == [(3000,)]


def test_load_delivery_enforces_data_contract(spark, tmp_path):
    contract = [
        SheetSpec("bnmrk_table_1", "workbook_cells"),
        SheetSpec("bnmrk_table_6", "workbook_cells", is_optional=True),
    ]
    cells_df = make_raw_table(
        spark, "workbook_cells", make_benchmark_workbook("A1") * 2
    )
    raw_dir = str(tmp_path / "raw")

    def write_and_load(name, *sheets, source_df=cells_df):
        for sheet in sheets:
            sheet_df = source_df.filter(source_df.sheet == sheet).drop("sheet")
            sheet_df.write.parquet(str(tmp_path / name / f"{sheet}.parquet"))
        return load_delivery(spark, str(tmp_path / name), raw_dir, contract)

    with pytest.raises(FileNotFoundError, match="bnmrk_table_1"):
        write_and_load("incomplete", "bnmrk_table_6")
    with pytest.raises(ValueError, match="row_label"):
        write_and_load("narrow", "bnmrk_table_1", source_df=cells_df.drop("row_label"))
    assert not (tmp_path / "raw").exists()

    date_typed_df = cells_df.withColumn("file_date", cells_df.file_date.cast("date"))
    write_and_load("final", "bnmrk_table_1", "bnmrk_table_6", source_df=date_typed_df)
    assert collect_sorted_tuples(
        RawTables(spark, raw_dir).read("workbook_cells")
    ) == collect_sorted_tuples(cells_df)
    spark.sql("CREATE DATABASE loaded")
    create_catalog_views(RawTables(spark, raw_dir), "workbook_cells", "loaded")
    assert (
        collect_sorted_tuples(spark.table("loaded.stg_bnmrk_table_6"), "value_numeric")
        == [(1,)] * 8
    )

    report_df = write_and_load("preliminary", "bnmrk_table_1")
    assert collect_sorted_tuples(report_df) == [
        ("bnmrk_table_1", False, True, 8),
        ("bnmrk_table_6", True, False, 0),
    ]
    empty_partition_df = spark.read.parquet(
        f"{raw_dir}/workbook_cells.parquet/sheet=bnmrk_table_6"
    )
    assert empty_partition_df.dtypes == cells_df.drop("sheet").dtypes


@pytest.mark.parametrize(
    "middle, fault",
    [
        (MsrBand(12, 19, 0.5, 0.2), "gap or overlap"),
        (MsrBand(9, 19, 0.5, 0.2), "gap or overlap"),
        (MsrBand(10, 19, 0.4, 0.2), "rate jump"),
        (MsrBand(19, 10, 0.5, 0.2), "inverted"),
        (MsrBand(10, None, 0.5, 0.2), "open at the high end"),
        (MsrBand(10, 19, None, 0.2), "missing rate"),
    ],
)
def test_rejects_invalid_msr_bands(middle, fault):
    first = MsrBand(None, 9, 0.5, 0.5)
    last = MsrBand(20, None, 0.2, 0.2)
    assert validate_msr_bands([last, MsrBand(10, 19, 0.5, 0.2), first]) == []
    with pytest.raises(ValueError, match=fault):
        Lookups(msr_bands=(first, middle, last))


def test_large_label_file_overrides_only_its_own_lookup(spark, tmp_path):
    with pytest.raises(ValueError, match="no lookup file"):
        read_lookups(spark, str(tmp_path))
    header = (
        "row_label_upper,enrollment_type,enrollment_type_label,enrollment_type_sort\n"
    )
    label_rows = "".join(f"KIDNEY {n},esrd,Kidney failure,7\n" for n in range(501))
    (tmp_path / "cohort_labels.csv").write_text(header + label_rows)
    lookups = read_lookups(spark, str(tmp_path))
    assert lookups.msr_bands == Lookups().msr_bands

    workbook = make_benchmark_workbook("A1", historical=[1], trend=None)
    workbook.cell("bnmrk_table_1", "Benchmark", " Kidney 500", "Benchmark", 2)
    ledger = Ledger(make_ledger(spark, workbook_cells=workbook).raw, lookups=lookups)
    assert collect_sorted_tuples(
        ledger.benchmark_historical, "value_text", *COHORT_COLUMNS
    ) == [
        ("1", "unmapped", "Unmapped", 99),
        ("2", "esrd", "Kidney failure", 7),
    ]

    (tmp_path / "cohort_labels.csv").write_text(header + label_rows * 2)
    with pytest.raises(ValueError, match="each of them once"):
        read_lookups(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "feed", "text", "number"),
    [
        (staging.stage_workbook_cells, "workbook_cells", "value_text", "value_numeric"),
        (
            staging.stage_settlement_cells,
            "settlement_cells",
            "value_text",
            "value_numeric",
        ),
        (staging.type_payment_columns, "non_claims_payments", "payamt", "amount"),
    ],
)
def test_overflowing_exponent_parses_as_null(spark, tmp_path, job, feed, text, number):
    values = ("1e2147483647", "12e2147483646", "-1E+99999999999", "1e14", "2.5e1")
    rows = [{text: value, "sheet": "stlmt_table_1"} for value in values]
    make_raw_table(spark, feed, rows).write.parquet(str(tmp_path / f"{feed}.parquet"))
    assert (
        collect_sorted_tuples(job(spark.newSession(), str(tmp_path)), number)
        == [(25,)] + [(None,)] * 4
    )


def test_scratch_path_requires_shared_storage(spark):
    path = new_scratch_path(spark, "trial")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert path.startswith(checkpoint_dir or spark.sparkContext.getCheckpointDir())
    unconfigured_cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(unconfigured_cluster, "trial")


def test_rejects_existing_unmanaged_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnFolder(spark, str(tmp_path))
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        MergedTable(spark, str(tmp_path)).replace(spark.sql("SELECT 'A1' AS aco_id"))


class TestMergedTable:
    START = [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)]

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = MergedTable(spark, str(tmp_path / "table"), buckets=3)
        table.replace(
            create_local_relation(spark, self.START, "aco_id STRING, amount INT")
        )
        return table

    @staticmethod
    def merge(table, rows, *scope):
        table.merge(
            create_local_relation(table.spark, rows, "aco_id STRING, amount INT"),
            create_local_relation(
                table.spark, [(key,) for key in scope], "aco_id STRING"
            ),
        )

    def test_merge_upserts_and_deletes_until_table_is_empty(self, table):
        for _ in range(2):
            self.merge(table, [("a", 9), ("d", 7)], "a", "b", "d", None)
            assert collect_sorted_tuples(table.read()) == [("a", 9), ("c", 4), ("d", 7)]
        self.merge(table, [], "a", "c", "d")
        assert table.read().columns == ["aco_id", "amount"]
        assert table.read().isEmpty()

    def test_rejects_rows_in_buckets_outside_merge_scope(self, table):
        with pytest.raises(ValueError, match="outside the scope"):
            self.merge(table, self.START, "a")
        assert collect_sorted_tuples(table.read()) == self.START

    def test_unaffected_buckets_are_not_rewritten(self, table):
        files_before = set(table.read().inputFiles())
        self.merge(table, [("a", 9)], "a")
        assert (
            len(files_before - set(table.read().inputFiles())) == 1 < len(files_before)
        )

    def test_recovers_merge_interrupted_after_clearing_buckets(
        self, table, monkeypatch
    ):
        def fail_after_retire(self, partition, contents):
            self._part(partition).retire()
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(MergedTable, "_switch", fail_after_retire)
            self.merge(table, [("a", 9)], "a", "b")
        self.merge(table, [("c", 8)], "c")
        assert collect_sorted_tuples(table.read()) == [("a", 9), ("c", 8), (None, 5)]
        self.merge(table, [("a", 10)], "a")
        self.merge(table, [], "d")
        assert collect_sorted_tuples(table.read()) == [("a", 10), ("c", 8), (None, 5)]

    @pytest.mark.parametrize("layout", [{}, {"buckets": 3, "year": "amount"}])
    def test_rejects_writer_with_mismatched_partition_layout(self, table, layout):
        with pytest.raises(ValueError, match="has 3 buckets of aco_id"):
            self.merge(MergedTable(table.spark, table.path, **layout), [("a", 9)], "a")
        assert collect_sorted_tuples(table.read()) == self.START

    def test_add_distinct_compacts_files_without_rewriting_other_years(
        self, spark, tmp_path
    ):
        log_table = MergedTable(spark, str(tmp_path), buckets=1, year="year")

        def append_rows(*rows):
            log_table.add_distinct(
                create_local_relation(
                    spark, rows, "aco_id STRING, year INT, amount INT"
                )
            )

        append_rows(("a", 2024, 0), ("a", 2025, 0))
        prior_year_files = list(tmp_path.glob("part=y2024*/*.parquet"))
        for batch in range(20):
            append_rows(("a", 2025, batch // 2))
        assert list(tmp_path.glob("part=y2024*/*.parquet")) == prior_year_files
        assert (log_table.read().count(), len(list(tmp_path.rglob("*.parquet")))) == (
            11,
            3,
        )

    def test_archives_replaced_partitions_from_previous_run(self, table):
        self.merge(MergedTable(table.spark, table.path, buckets=3), [("a", 9)], "a")
        assert len((table.folder / "_replaced").names()) == 1
