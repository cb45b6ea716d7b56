"""Normalise nested hospital records into nine relational tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions import documents
from tallyhouse.operators.constraints import accepted, validate_load, rejected
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.mutations import split
from tallyhouse.operators.ordered import number_rows
from tallyhouse.policy import REPORT_TIME
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.specs import Field, ForeignKey, TableSpec
from tallyhouse.sources.tables import HOSPITAL_SOURCE_TABLES, TIMESTAMP_TYPE
from tallyhouse.sources.warehouse import Warehouse

_PATIENT_ID = Field("patient_id", "bigint")
_DOCTOR_ID = Field("doctor_id", "bigint")
_PATIENT_FK = ForeignKey(("patient_id",), "patient", "cascade")
_DOCTOR_FK = ForeignKey(("doctor_id",), "doctor", "cascade")
_NAME_FIELD = Field("name", "varchar(100)", required=True)
_PHONE_FIELD = Field("phone_number", "varchar(20)", required=True)


def _build_surrogate_key_spec(
    name: str, key: str, *fields: Field, parents: tuple[ForeignKey, ...] = ()
) -> TableSpec:
    return TableSpec(
        name, (Field(key, "bigint"), *fields), key=(key,), foreign_keys=parents
    )


HOSPITAL_TABLES = (
    TableSpec(
        "department",
        (
            Field("dept_code", "varchar(10)"),
            Field("dept_name", "varchar(100)", required=True),
            Field("location", "varchar(100)"),
            Field(
                "created_at", TIMESTAMP_TYPE, default=f"TIMESTAMP_NTZ '{REPORT_TIME}'"
            ),
        ),
        key=("dept_code",),
    ),
    TableSpec(
        "hospital_room",
        (Field("room_id", "int"), Field("dept_code", "varchar(10)")),
        key=("room_id", "dept_code"),
        foreign_keys=(ForeignKey(("dept_code",), "department", "cascade"),),
    ),
    _build_surrogate_key_spec(
        "patient",
        "patient_id",
        _NAME_FIELD,
        Field("birthdate", "date"),
        Field("street", "varchar(100)"),
        Field("city", "varchar(50)"),
        Field("state", "varchar(50)"),
        Field("zip", "varchar(10)"),
        Field("insurance_info", "varchar(200)"),
    ),
    _build_surrogate_key_spec(
        "patient_phone", "phone_id", _PATIENT_ID, _PHONE_FIELD, parents=(_PATIENT_FK,)
    ),
    _build_surrogate_key_spec("doctor", "doctor_id", _NAME_FIELD),
    _build_surrogate_key_spec(
        "doctor_phone", "phone_id", _DOCTOR_ID, _PHONE_FIELD, parents=(_DOCTOR_FK,)
    ),
    _build_surrogate_key_spec(
        "doctor_specialization",
        "spec_id",
        _DOCTOR_ID,
        Field("specialization", "varchar(100)", required=True),
        parents=(_DOCTOR_FK,),
    ),
    _build_surrogate_key_spec(
        "appointment",
        "appointment_id",
        _PATIENT_ID,
        _DOCTOR_ID,
        Field("date_time", TIMESTAMP_TYPE, required=True),
        Field("purpose", "varchar(200)"),
        Field("notes"),
        parents=(_PATIENT_FK, _DOCTOR_FK),
    ),
    _build_surrogate_key_spec(
        "prescription",
        "prescription_id",
        _PATIENT_ID,
        _DOCTOR_ID,
        Field("dosage", "varchar(50)"),
        Field("instruction"),
        parents=(_PATIENT_FK, _DOCTOR_FK),
    ),
)


@scoped
def load_hospital_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw ward, patient, doctor and entry records into the nine hospital tables."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    wards_df, patients_df, doctors_df, entries_df = (
        warehouse.read(spec.name).withColumnRenamed(spec.key[0], "source_id")
        for spec in HOSPITAL_SOURCE_TABLES
    )
    prescriptions_df, appointments_df = split(entries_df, col("kind") == "prescription")
    visit_key_exprs = (
        "source_id",
        "patient_ref AS patient_source_id",
        "doctor_ref AS doctor_source_id",
    )
    sources = {
        "wards": wards_df,
        "patients": patients_df.select("*", "address.*").drop("address"),
        "doctors": doctors_df,
        "appointments": appointments_df.selectExpr(
            *visit_key_exprs, "date_time", "purpose", "notes"
        ),
        "prescriptions": prescriptions_df.selectExpr(
            *visit_key_exprs, "dosage", "instruction"
        ),
    }
    return load_hospital(warehouse, sources)


def load_hospital(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Generate surrogate keys, explode multivalued attributes into child tables, validate and publish.

    In each DataFrame of `sources`, `source_id` must be unique and defines the load order. Rejections
    cascade to dependent rows, and all rejected rows are written to `hospital_quarantine`. Returns row
    counts by table and outcome.
    """
    validated_tables = validate_load(
        HOSPITAL_TABLES, _normalise_records(warehouse.spark, sources), "position"
    )
    rejected_dfs = (
        rejected(df).select(
            lit(name).alias("table_name"),
            "fault",
            documents.write(struct("*")).alias("row"),
        )
        for name, df in validated_tables.items()
    )
    tables = {
        spec.name: accepted(validated_tables[spec.name], spec)
        for spec in HOSPITAL_TABLES
    }
    warehouse.publish({**tables, "hospital_quarantine": union_all(rejected_dfs)})
    outcomes_df = warehouse.read("hospital_quarantine").selectExpr(
        "table_name", "fault AS outcome"
    )
    for name in tables:
        outcomes_df = outcomes_df.union(
            warehouse.read(name).select(lit(name), lit("accepted"))
        )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count")
    )


def _normalise_records(
    spark: SparkSession, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the candidate rows for each table, with their load order in `position`."""
    parent_tables = _assign_surrogate_keys(
        spark, patient=sources["patients"], doctor=sources["doctors"]
    )
    patients_df = parent_tables["patient"]
    doctors_df = parent_tables["doctor"]
    wards_df = sources["wards"]
    child_tables = _assign_surrogate_keys(
        spark,
        patient_phone=_explode_attribute(
            patients_df, "patient_id", "phones", "phone_number"
        ),
        doctor_phone=_explode_attribute(
            doctors_df, "doctor_id", "phones", "phone_number"
        ),
        doctor_specialization=_explode_attribute(
            doctors_df, "doctor_id", "specializations", "specialization"
        ),
        hospital_room=_explode_attribute(wards_df, "dept_code", "rooms", "room_id"),
        appointment=sources["appointments"],
        prescription=sources["prescriptions"],
    )
    visit_tables = {
        name: _resolve_foreign_keys(child_tables[name], parent_tables)
        for name in ("appointment", "prescription")
    }
    return {
        "department": wards_df.withColumn("position", col("source_id")),
        **parent_tables,
        **child_tables,
        **visit_tables,
    }


def _assign_surrogate_keys(
    spark: SparkSession, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Number each table's rows in source order, using the row number as the key if the key column is missing."""
    key_by_table = {spec.name: spec.key[0] for spec in HOSPITAL_TABLES}

    def assign_key(key: str, df: DataFrame) -> DataFrame:
        order_by = [name for name in ("source_id", "value_no") if name in df.columns]
        df = materialize(number_rows(df, order_by, "position"))
        return df if key in df.columns else df.withColumn(key, col("position"))

    results = run_concurrently(
        spark,
        (partial(assign_key, key_by_table[name], df) for name, df in tables.items()),
    )
    return dict(zip(tables, results, strict=True))


def _explode_attribute(
    parent_df: DataFrame, key: str, array_column: str, output_column: str
) -> DataFrame:
    return parent_df.select(
        "source_id", key, posexplode(array_column).alias("value_no", output_column)
    )


def _resolve_foreign_keys(
    df: DataFrame, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up the surrogate key for each source id. Unmatched ids map to 0, which fails the foreign key check."""
    for parent_name, parent_df in parent_tables.items():
        source_key = f"{parent_name}_source_id"
        surrogate_key = f"{parent_name}_id"
        df = df.join(
            parent_df.select(col("source_id").alias(source_key), surrogate_key),
            source_key,
            "left",
        )
        df = df.withColumn(
            surrogate_key, coalesce(surrogate_key, when(isnotnull(source_key), 0))
        )
    return df
