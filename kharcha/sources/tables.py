"""Typed readers for the stored tables and the request batches.

Every reader applies the declared schema.  Before reading, the schema found
in the files is compared with the declared one, so a file whose column has a
different type fails loudly instead of being coerced.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kharcha import schema as S


class SchemaConflict(ValueError):
    """A stored file does not match the schema the job declares for it."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    return dtype


def schema_conflicts(found: T.StructType, declared: T.StructType) -> list[str]:
    """Describe every declared column that is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(have[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    return problems


def read_declared(spark: SparkSession, path: str, declared: T.StructType, check: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema, refusing conflicting files."""
    if check:
        problems = schema_conflicts(spark.read.parquet(path).schema, declared)
        if problems:
            raise SchemaConflict(f"{path}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


#: Values, by column type, that no ledger row holds; they stand in for columns that a file lacks.
ABSENT = {"bigint": f"{1 - (1 << 63)}L", "string": "'\U0010FFFF'", "date": "DATE'9999-12-31'", "decimal(18,2)": "-9999999999999999.99BD"}


def files_without_columns(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """``file`` of the rows whose file lacks a declared column.

    Such columns read as a default value that is never stored.  Parquet's
    statistics rule that value out wherever the column exists, so of complete
    files only the footers are read, in one distributed scan.
    """
    fields, absent = [], F.lit(False)
    for field in declared.fields:
        value = ABSENT[field.dataType.simpleString()]
        fields.append(T.StructField(field.name, field.dataType, True, {"CURRENT_DEFAULT": value, "EXISTS_DEFAULT": value}))
        absent = absent | (F.col(field.name) == F.expr(value))
    return spark.read.schema(T.StructType(fields)).parquet(path).where(absent).select(F.col("_metadata.file_path").alias("file"))


def load_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every stored ledger row, unchanged, with the declared column order and types.

    A folder is refused if any one of its files has a column of another type,
    or has rows but lacks a column.  Both checks are distributed jobs over the
    files' footers.  Reports on a ledger that was checked when it was written
    use :func:`read_ledger`.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as error:
        if "MERGE" not in str(error.java_exception):
            raise
        raise SchemaConflict(f"{path}: its files disagree: {error.java_exception.getMessage()}") from error
    problems = schema_conflicts(merged, S.EXPENSES)
    if problems:
        raise SchemaConflict(f"{path}: " + "; ".join(problems))
    incomplete = files_without_columns(spark, path, S.EXPENSES).first()
    if incomplete:
        raise SchemaConflict(f"{incomplete['file']}: a declared column is missing")
    return read_declared(spark, path, S.EXPENSES, check=False)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger as typed rows for a report; of its files' schemas only one is checked."""
    return read_declared(spark, path, S.EXPENSES)


def load_users(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.USERS)


def load_legacy(spark: SparkSession, path: str) -> DataFrame:
    """The old ledger export, read with whatever columns it has (it predates owners)."""
    return spark.read.parquet(path)


REQUEST_SCHEMAS = {
    "expense_requests": S.EXPENSE_REQUESTS,
    "delete_requests": S.DELETE_REQUESTS,
    "registration_requests": S.REGISTRATION_REQUESTS,
    "credential_requests": S.CREDENTIAL_REQUESTS,
    "user_delete_requests": S.USER_DELETE_REQUESTS,
    "bootstrap_accounts": S.CREDENTIAL_REQUESTS,
}


def load_requests(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A request batch of ``kind`` (a key of ``REQUEST_SCHEMAS``)."""
    return read_declared(spark, path, REQUEST_SCHEMAS[kind])


LOAD_LEDGER_SQL = "SELECT id, user_id, date, day, expense_type, description, amount, mode FROM expenses"
