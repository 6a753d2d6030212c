"""Strict readers for the raw tables.

A table ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a folder
of part files). Reading checks the file schema against the declared one
(names and types, nullability aside) from Parquet footers only, then reads
with the declared schema so the scan prunes columns and pushes filters.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tallyframe.session import join_path
from tallyframe.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")


def _shape(dtype):
    """Type without nullability, for comparison."""
    if isinstance(dtype, StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dtype.fields))
    if isinstance(dtype, ArrayType):
        return ("array", _shape(dtype.elementType))
    return dtype.simpleString()


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    found_fields = {f.name: _shape(f.dataType) for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_fields:
            problems.append(f"missing column {field.name}")
        elif found_fields[field.name] != _shape(field.dataType):
            problems.append(f"{field.name}: stored {found_fields[field.name]}, "
                            f"declared {_shape(field.dataType)}")
    declared_names = {field.name for field in declared.fields}
    problems += [f"undeclared column {name}" for name in found_fields if name not in declared_names]
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


#: Part files whose footers are read at once.
FOOTERS_AT_ONCE = 16

_CHECKED: set[tuple[str, str]] = set()


def check_part_files(spark: SparkSession, base_dir: str, name: str) -> None:
    """Fail if any part file of a table departs from its declared schema.

    Only footers are read. Meant for jobs that take over new files; reading a
    table checks one file.
    """
    files = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name)).inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            check_schema(found, SCHEMAS[name], f"{name}, file {file}")


def read_table(spark: SparkSession, base_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read raw table ``name`` under ``base_dir`` with its declared schema.

    The stored schema is checked once per session and path, on one of its
    files. Tables without a declared schema are read as stored.
    """
    path = table_path(base_dir, name)
    declared = SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    marker = (spark.sparkContext.applicationId, path)
    if strict and marker not in _CHECKED:
        check_schema(spark.read.parquet(path).schema, declared, name)
        _CHECKED.add(marker)
    return spark.read.schema(declared).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or None where no such folder exists; any other error stands."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_stream(spark: SparkSession, source_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Open raw table ``name`` as a file stream.

    ``source_dir`` is a folder into which files of this table arrive; files
    named ``<name>*.parquet`` are picked up, and the part files of folders of
    that name, so several tables may share a landing folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(join_path(source_dir, f"{name}*.parquet"))
