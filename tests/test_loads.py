"""Test that load jobs match sequential inserts and account for every input line."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.foreign_keys import delete_cascading
from tallyhouse.plans import loads, views
from tallyhouse.plans.loads.bank import export_bank_files
from tallyhouse.plans.loads.hospital import HOSPITAL_TABLES
from tallyhouse.sources.tables import BANK_TABLES
from tallyhouse.sources.warehouse import Warehouse
from tests.models import feed
from tests.support import assert_rows_equal, load_rows, write_tables


def assert_employees_added(warehouse: Warehouse, added_count: int) -> None:
    employees = warehouse.read("employees")
    expected_count = len(load_rows(warehouse.input_dir, "employees")) + added_count
    assert (
        employees.count()
        == employees.select("emp_id").distinct().count()
        == expected_count
    )


def test_shop_load_matches_sequential_inserts(spark, input_dir, output_dir):
    outcomes = feed.compute_shop_outcomes(input_dir)
    assert_rows_equal(loads.load_shop_tables(spark, input_dir, output_dir), outcomes)
    warehouse = Warehouse(spark, input_dir, output_dir)
    lines = {line.line_id: line for line in feed.read_lines(input_dir)}
    for target in feed.REQUIRED_COLUMNS:
        accepted_rows = [
            lines[line_id].row
            for line_id, *result, _ in outcomes
            if result == [target, "accepted"]
        ]
        assert_rows_equal(
            warehouse.read(f"shop_{target}"),
            [tuple(row.values()) for row in accepted_rows],
        )
    assert_rows_equal(
        warehouse.read("shop_quarantine").select("line_id", "row_json", "fault"),
        [
            (line_id, lines[line_id].row_json, outcome)
            for line_id, _, outcome, _ in outcomes
            if outcome != "accepted"
        ],
    )


def test_strict_load_publishes_nothing_if_a_line_is_rejected(
    spark, awkward_dir, output_dir
):
    with pytest.raises(ConstraintViolation):
        loads.load_shop_tables(spark, awkward_dir, output_dir, strict=True)
    assert not Warehouse(spark, awkward_dir, output_dir).has("shop_products")


def test_invalid_line_quarantines_entire_statement(spark, input_dir, output_dir):
    statements = defaultdict(list)
    for line in feed.read_lines(input_dir):
        if line.target in feed.REQUIRED_COLUMNS:
            statements[line.statement_id].append(line)
    invalid_ids = {
        key: [line.line_id for line in lines if line.fault]
        for key, lines in statements.items()
    }
    assert_rows_equal(
        loads.load_statements_strict(spark, input_dir, output_dir),
        [
            (key, len(statements[key]), len(ids), min(ids, default=None), not ids)
            for key, ids in invalid_ids.items()
        ],
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    quarantined_count = sum(
        len(lines) for key, lines in statements.items() if invalid_ids[key]
    )
    loaded_count = sum(
        warehouse.read(f"strict_{target}").count() for target in feed.REQUIRED_COLUMNS
    )
    assert warehouse.read("strict_quarantine").count() == quarantined_count
    assert loaded_count == sum(map(len, statements.values())) - quarantined_count


def test_hire_rows_are_coerced(spark, input_dir):
    assert_rows_equal(
        loads.coerce_hire_rows(spark, input_dir),
        [
            (
                line.line_id,
                line.misfit or line.fault,
                *([None] * 6 if line.fault else line.row.values()),
            )
            for line in feed.read_lines(input_dir)
            if line.target == "employees"
        ],
    )


def test_hires_get_defaults_and_stable_ids_on_rerun(spark, input_dir, output_dir):
    expected = [
        (
            line.line_id,
            emp_id,
            f"{line.row['first_name'] or ''} {line.row['last_name'] or ''}",
        )
        + (line.row["department"], line.row["salary"], line.row["hire_date"])
        + (line.row["status"] if "status" in line.fields else "Active",)
        for emp_id, line in enumerate(
            feed.read_valid_hires(input_dir),
            load_rows(input_dir, "employees")[-1].emp_id + 1,
        )
    ]
    for _ in range(2):
        assert_rows_equal(loads.hire_employees(spark, input_dir, output_dir), expected)
    assert_employees_added(Warehouse(spark, input_dir, output_dir), len(expected))


def test_hire_if_absent_skips_duplicate_names(spark, input_dir, output_dir):
    id_by_name = {
        (row.first_name, row.last_name): row.emp_id
        for row in reversed(load_rows(input_dir, "employees"))
    }
    seen_names, expected = set(id_by_name), []
    for line in feed.read_valid_hires(input_dir):
        name = line.row["first_name"], line.row["last_name"]
        expected.append(
            (
                line.line_id,
                *name,
                *(
                    (True, None)
                    if None in name
                    else (name not in seen_names, id_by_name.get(name))
                ),
            )
        )
        seen_names.add(name)
    for _ in range(2):
        assert_rows_equal(loads.hire_if_absent(spark, input_dir, output_dir), expected)
    assert_employees_added(
        Warehouse(spark, input_dir, output_dir), sum(row[3] for row in expected)
    )


def test_write_through_view_enforces_view_filter(spark, input_dir, output_dir):
    view_rows = [
        row
        for row in load_rows(input_dir, "employees")
        if row.department == "IT" and row.salary is not None
    ]
    expected = [
        ("updated", row.emp_id, "IT", 52_000)
        for row in view_rows
        if row.salary < 52_000
    ]
    for line in feed.read_valid_hires(input_dir):
        outcome = "inserted" if line.row["department"] == "IT" else "rejected"
        expected.append(
            (outcome, line.line_id, line.row["department"], line.row["salary"])
        )
    for _ in range(2):
        assert_rows_equal(
            views.write_through_view(spark, input_dir, output_dir), expected
        )
    assert_employees_added(
        Warehouse(spark, input_dir, output_dir),
        sum(row[0] == "inserted" for row in expected),
    )


def test_bank_tables_round_trip_through_export_and_load(
    spark, awkward_dir, tmp_path, output_dir
):
    source = Warehouse(spark, awkward_dir)
    text_dir = tmp_path / "text"
    export_bank_files(source, str(text_dir))
    # Add two synthetic rows: one with a malformed rate and one with a duplicate key.
    (text_dir / "exchange_rates.csv" / "rest.csv").write_text(
        "rate_id,from_currency,to_currency,rate,valid_from,valid_to\n"
        "900,USD,KZT,lots,2024-01-01T00:00:00.000000,\\N\n"
        "1,GBP,KZT,1.0,2024-01-01T00:00:00.000000,\\N\n"
    )
    totals = {
        row.table_name: row
        for row in loads.load_bank_files(spark, str(text_dir), output_dir).collect()
    }
    target = Warehouse(spark, str(text_dir), output_dir)
    assert_rows_equal(target.read("exchange_rates"), source.read("exchange_rates"))
    assert_rows_equal(
        target.read("exchange_rates_quarantine").select("fault"),
        [("malformed",), ("duplicate",)],
    )
    for spec in BANK_TABLES:
        accepted_df = target.read(spec.name)
        rejected_df = target.read(f"{spec.name}_quarantine")
        assert (totals[spec.name].accepted, totals[spec.name].rejected) == (
            accepted_df.count(),
            rejected_df.count(),
        )
        if spec.name != "exchange_rates":
            assert_rows_equal(
                accepted_df.union(rejected_df.select(*spec.columns)),
                source.read(spec.name),
            )


def test_hospital_records_are_normalised_and_deletes_cascade(
    spark, tmp_path, output_dir
):
    # All names and phone numbers are synthetic.
    base_entry = dict(kind="appointment", doctor_ref=9, date_time="2025-01-01 09:00")
    write_tables(
        tmp_path,
        hospital_wards=[
            (1, "EYE", "Eyes", None, [1, 2, 2]),
            (2, "EYE", "Two", None, []),
            (3, "ENT", None, None, [1]),
        ],
        hospital_patients=[
            dict(
                patient_ref=50,
                name="Mira",
                phones=["555-01", "555-02"],
                address={"city": "Taraz"},
            ),
            dict(patient_ref=40, name="x" * 101, phones=["555-03"]),
            dict(patient_ref=60, name="Olzhas"),
        ],
        hospital_doctors=[(9, "Dana", ["Eyes", None], ["555-04"])],
        hospital_entries=[
            dict(base_entry, entry_ref=1, patient_ref=50),
            dict(base_entry, entry_ref=2, patient_ref=77),
            dict(
                base_entry,
                entry_ref=3,
                patient_ref=60,
                doctor_ref=None,
                kind="Prescription",
            ),
            dict(base_entry, entry_ref=4, patient_ref=60, date_time=None),
            dict(
                base_entry,
                entry_ref=5,
                patient_ref=50,
                kind="prescription",
                dosage="5 mg",
                purpose="x" * 201,
            ),
        ],
    )
    counts = defaultdict(dict)
    for table, outcome, count in loads.load_hospital_records(
        spark, str(tmp_path), output_dir
    ).collect():
        counts[table][outcome] = count
    assert counts == {
        "department": {"accepted": 1, "duplicate": 1, "not_null": 1},
        "hospital_room": {"accepted": 2, "duplicate": 1, "foreign_key": 1},
        "patient": {"accepted": 2, "bad_type": 1},
        "patient_phone": {"accepted": 2, "foreign_key": 1},
        "doctor": {"accepted": 1},
        "doctor_phone": {"accepted": 1},
        "doctor_specialization": {"accepted": 1, "not_null": 1},
        "appointment": {"accepted": 2, "foreign_key": 1, "not_null": 1},
        "prescription": {"accepted": 1},
    }
    warehouse = Warehouse(spark, str(tmp_path), output_dir)
    tables = {spec.name: warehouse.read(spec.name) for spec in HOSPITAL_TABLES}
    assert_rows_equal(
        tables["patient"].select("patient_id", "name", "city"),
        [(2, "Mira", "Taraz"), (3, "Olzhas", None)],
    )
    assert tables["department"].first().created_at == datetime(2024, 5, 31, 18)
    results = delete_cascading(
        HOSPITAL_TABLES, tables, "patient", col("name") == "Mira"
    )
    deleted_counts = {
        name: count
        for name, result in results.items()
        if (count := result.rows.count())
    }
    assert deleted_counts == {
        "patient": 1,
        "patient_phone": 2,
        "appointment": 1,
        "prescription": 1,
    }
