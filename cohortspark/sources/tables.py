"""Table access for a clinical dataset in the common data model.

A :class:`Cdm` is an immutable handle over one dataset. Tables come either from a
Parquet root (``<root>/<name>.parquet``) or from DataFrames handed in directly,
which is how tests and callers with their own catalog use it. Known tables are read
with their declared schema, so a plan never depends on what a file happens to infer
and every operator sees the same types (64-bit ids, ``date`` dates, ``timestamp``
datetimes).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the tables the operators read, in the data model's column order.
SCHEMAS: dict[str, str] = {
    "person": (
        "person_id bigint, gender_concept_id bigint, year_of_birth bigint, month_of_birth bigint, "
        "birth_datetime timestamp, race_concept_id bigint, ethnicity_concept_id bigint, "
        "provider_id bigint, person_source_value string"
    ),
    "condition_occurrence": (
        "condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint, "
        "condition_start_date date, condition_end_date date, condition_type_concept_id bigint, "
        "condition_source_value string, condition_source_concept_id bigint"
    ),
    "drug_exposure": (
        "drug_exposure_id bigint, person_id bigint, drug_concept_id bigint, "
        "drug_exposure_start_date date, drug_exposure_end_date date, quantity double, "
        "days_supply bigint, sig string, drug_source_value string"
    ),
    "measurement": (
        "measurement_id bigint, person_id bigint, measurement_concept_id bigint, "
        "measurement_date date, measurement_datetime timestamp, operator_concept_id bigint, "
        "value_as_number double, value_as_concept_id bigint, unit_concept_id bigint, "
        "range_low double, range_high double, measurement_source_value string, "
        "unit_source_value string"
    ),
    "observation": (
        "observation_id bigint, person_id bigint, observation_concept_id bigint, "
        "observation_date date, observation_datetime timestamp, value_as_number double, "
        "value_as_string string, value_as_concept_id bigint, unit_concept_id bigint, "
        "provider_id bigint, observation_source_value string, "
        "observation_source_concept_id bigint, value_source_concept_id bigint, "
        "value_source_value string"
    ),
    "procedure_occurrence": (
        "procedure_occurrence_id bigint, person_id bigint, procedure_concept_id bigint, "
        "procedure_date date, quantity bigint, procedure_source_value string"
    ),
    "device_exposure": (
        "device_exposure_id bigint, person_id bigint, device_concept_id bigint, "
        "device_exposure_start_date date, device_exposure_end_date date, device_source_value string"
    ),
    "visit_occurrence": (
        "visit_occurrence_id bigint, person_id bigint, visit_concept_id bigint, "
        "visit_start_date date, visit_end_date date, provider_id bigint, visit_source_value string"
    ),
    "ds_survey": "person_id bigint, survey_datetime timestamp, survey string",
    "concept": (
        "concept_id bigint, concept_name string, domain_id string, vocabulary_id string, "
        "concept_class_id string, standard_concept string, concept_code string, "
        "valid_start_date date, valid_end_date date"
    ),
    "concept_ancestor": (
        "ancestor_concept_id bigint, descendant_concept_id bigint, "
        "min_levels_of_separation bigint, max_levels_of_separation bigint"
    ),
    "concept_relationship": "concept_id_1 bigint, concept_id_2 bigint, relationship_id string",
    "observation_period": (
        "observation_period_id bigint, person_id bigint, observation_period_start_date date, "
        "observation_period_end_date date"
    ),
}


@dataclass(frozen=True)
class Domain:
    """Where one kind of dated, coded event lives."""

    name: str
    table: str
    concept_col: str
    start_col: str
    end_col: str | None
    value_cols: tuple[str, ...] = ()

    @property
    def id_col(self) -> str:
        return f"{self.table}_id"

    @property
    def ext_table(self) -> str:
        return f"{self.table}_ext"


# The seven event domains: table, concept column, start date, end date, value columns.
DOMAINS: dict[str, Domain] = {
    "condition": Domain("condition", "condition_occurrence", "condition_concept_id",
                        "condition_start_date", "condition_end_date"),
    "measurement": Domain("measurement", "measurement", "measurement_concept_id",
                          "measurement_date", None,
                          ("value_as_number", "value_as_concept_id", "unit_concept_id")),
    "observation": Domain("observation", "observation", "observation_concept_id",
                          "observation_date", None,
                          ("value_as_number", "value_as_concept_id", "unit_concept_id",
                           "value_as_string")),
    "procedure": Domain("procedure", "procedure_occurrence", "procedure_concept_id",
                        "procedure_date", None),
    "drug": Domain("drug", "drug_exposure", "drug_concept_id", "drug_exposure_start_date",
                   "drug_exposure_end_date"),
    "device": Domain("device", "device_exposure", "device_concept_id",
                     "device_exposure_start_date", "device_exposure_end_date"),
    "visit": Domain("visit", "visit_occurrence", "visit_concept_id", "visit_start_date",
                    "visit_end_date"),
}

# Types of every value column any domain carries; a domain without one yields nulls.
VALUE_TYPES: dict[str, str] = {
    "value_as_number": "double",
    "value_as_concept_id": "bigint",
    "unit_concept_id": "bigint",
    "value_as_string": "string",
}

EXT_SCHEMA = "{key} bigint, src_id string"


def domain(name: str) -> Domain:
    try:
        return DOMAINS[name]
    except KeyError:
        raise ValueError(
            f"unknown domain {name!r}; expected one of {sorted(DOMAINS)}") from None


@dataclass(frozen=True)
class Cdm:
    """A dataset: a Parquet root or a database of Spark's catalog, explicit DataFrames, or both
    (DataFrames win). :func:`open_dataset` opens a database by its name."""

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    database: str | None = None

    def schema_of(self, name: str) -> str | None:
        if name in SCHEMAS:
            return SCHEMAS[name]
        if name.endswith("_ext"):
            return EXT_SCHEMA.format(key=f"{name[:-4]}_id")
        return None

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.database is not None:
            return self.spark.table(self._qualified(name))
        if self.root is None:
            raise KeyError(f"table {name!r} is not in this dataset")
        reader = self.spark.read
        schema = self.schema_of(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def has_table(self, name: str) -> bool:
        """Whether the dataset holds table ``name`` (a given frame or a Parquet folder)."""
        if name in self.frames:
            return True
        if self.database is not None:
            return self.spark.catalog.tableExists(self._qualified(name))
        if self.root is None:
            return False
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))

    def _qualified(self, name: str) -> str:
        return ".".join(f"`{part}`" for part in [*self.database.split("."), name])

    def existing_table(self, name: str) -> DataFrame:
        """Table ``name``, or a clear error if the dataset lacks it."""
        if not self.has_table(name):
            raise KeyError(f"the dataset {self.database or self.root or ''} has no table {name!r}")
        return self.table(name)

    def with_tables(self, **frames: DataFrame) -> "Cdm":
        """A copy of this handle with some tables replaced, e.g. derived periods."""
        return replace(self, frames={**self.frames, **frames})


def open_dataset(spark: SparkSession, name: str) -> Cdm:
    """The dataset kept in the catalog database ``name``. Its tables are used as the catalog has them, so bucketed ones
    join without a shuffle. A database that is missing or has no ``person`` table is an error here, not later."""
    if not spark.catalog.databaseExists(name):
        raise ValueError(f"there is no dataset named {name!r} in the catalog")
    cdm = Cdm(spark, database=name)
    if not cdm.has_table("person"):
        raise ValueError(f"{name!r} is not a clinical dataset: it has no table 'person'")
    return cdm


def register_dataset(spark: SparkSession, name: str, root: str, tables: Sequence[str] | None = None) -> None:
    """Make the Parquet tables under ``root`` (by default every known one there) known to the catalog as database ``name``.
    No data is copied, and tables that the database already has stay as they are."""
    files = Cdm(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    for table in tables if tables is not None else filter(files.has_table, SCHEMAS):
        full = f"`{name}`.`{table}`"
        if not spark.catalog.tableExists(full):
            spark.catalog.createTable(full, path=f"{root.rstrip('/')}/{table}.parquet", source="parquet", schema=files.table(table).schema)


def scan(cdm: Cdm, name: str) -> DataFrame:
    """Read a named table with its declared schema; stored copies stay copies."""
    return cdm.table(name)
