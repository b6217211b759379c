"""Document-store collections and conforming loose documents to a typed schema.

A collection is addressed by a data source format and its options, so the same
code reads Parquet or JSON folders and, where its connector is installed, a
document database (the connector's format name with its database and
collection options).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

_INT_MAX = 2147483647


def read_collection(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                    schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Full scan of a collection; the schema is inferred unless given."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def write_collection(df: DataFrame, fmt: str = "parquet", path: str | None = None,
                     mode: str = "append", **options: str) -> None:
    """Add the rows of ``df`` to a collection."""
    writer = df.write.format(fmt).mode(mode).options(**options)
    if path:
        writer.save(path)
    else:
        writer.save()


def with_missing_fields(documents: DataFrame, schema: T.StructType) -> DataFrame:
    """Documents bound to ``schema``; fields that no document has, nested ones too, are null.

    An inferred schema knows only the fields it met.
    """
    def bind(found: T.StructType, wanted: T.StructType, path: str = "") -> list[Column]:
        out = []
        for field in wanted.fields:
            name = f"{path}`{field.name}`"
            if field.name not in found.names:
                column = F.lit(None).cast(field.dataType)
            elif isinstance(field.dataType, T.StructType):
                inner = F.struct(*bind(found[field.name].dataType, field.dataType, f"{name}."))
                column = F.when(F.col(name).isNotNull(), inner)
            elif isinstance(field.dataType, T.IntegerType):
                column = whole_int(F.col(name).cast("double"), field.name)
            else:
                column = F.col(name).cast(field.dataType)
            out.append(column.alias(field.name))
        return out

    return documents.select(*bind(documents.schema, schema))


def whole_int(column: Column, name: str) -> Column:
    """Cast a whole-number double to int; a fraction or out-of-range value raises.

    A null stays null: a field missing from a document is not an error.
    """
    ok = (column.isNull()
          | ((column >= 0 - _INT_MAX - 1) & (column <= _INT_MAX) & ((column % 1) == 0)))
    return F.when(ok, column.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} is not a whole number in int range: "),
                               column.cast("string")))).cast("int")


def conform(df: DataFrame, schema: T.StructType, whole_number_ints: bool = True) -> DataFrame:
    """Bind columns by name and cast them to ``schema``.

    A column of ``schema`` missing from the whole input is an error.  With
    ``whole_number_ints``, doubles bound to int columns must be whole numbers in
    int range (checked per row); anything else would silently change a code.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks column(s) {missing}; present: {df.columns}")
    source_types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        column = F.col(field.name)
        if (whole_number_ints and isinstance(field.dataType, T.IntegerType)
                and isinstance(source_types[field.name], (T.DoubleType, T.FloatType,
                                                         T.DecimalType))):
            column = whole_int(column.cast("double"), field.name)
        else:
            column = column.cast(field.dataType)
        out.append(column.alias(field.name))
    return df.select(*out)
