"""The schema registry table: ``schema_id``, ``subject``, ``version``, ``schema``.

The registry is a handful of schema versions that does not grow with the data.
Looking ids up is metadata work, like a registry client call, so its few
rows are fetched to the driver and the ids used as literals.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from tvaudience.functions.avro import FIELD_KINDS, AvroField
from tvaudience.sources.topics import table_path

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
    ]
)


def load_registry(spark: SparkSession, tables_dir: str) -> list[Row]:
    """The registered schema versions, read once for a job that looks up several records."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(table_path(tables_dir, "avro_schemas")).collect()


def _versions(registry: list[Row], record_name: str) -> list[Row]:
    return [row for row in registry if row.schema and json.loads(row.schema).get("name") == record_name]


def schema_ids(registry: list[Row], record_name: str) -> list[int]:
    """All registered ids whose Avro record is named ``record_name``."""
    return sorted(row.schema_id for row in _versions(registry, record_name))


def writer_schema_id(registry: list[Row], record_name: str) -> int:
    """The id of the latest registered version of a record, used when writing."""
    found = _versions(registry, record_name)
    if not found:
        raise ValueError(f"record {record_name} is not registered")
    return max(found, key=lambda row: (row.version, row.schema_id)).schema_id


def record_fields(schema: str, columns: dict[str, str]) -> tuple[AvroField, ...]:
    """The fields of a flat record's Avro schema in wire order, named by ``columns`` where it lists them."""
    fields = []
    for field in json.loads(schema)["fields"]:
        kind = field["type"]
        if isinstance(kind, list):
            if len(kind) != 2 or kind[0] != "null":
                raise ValueError(f"unsupported union {kind} of field {field['name']}")
            kind = f"nullable_{kind[1]}"
        if kind not in FIELD_KINDS:
            raise ValueError(f"unsupported type {kind} of field {field['name']}")
        fields.append(AvroField(columns.get(field["name"], field["name"]), kind))
    return tuple(fields)


def record_versions(registry: DataFrame, columns: dict[str, str]) -> dict[int, tuple[AvroField, ...]]:
    """The fields of each schema id in ``registry``, which holds the versions of one record, oldest first."""
    rows = registry.select("schema_id", "version", "schema").collect()
    return {int(r.schema_id): record_fields(r.schema, columns) for r in sorted(rows, key=lambda r: (r.version, r.schema_id))}
