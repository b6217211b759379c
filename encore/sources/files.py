"""CSV exports of listens and of the song catalogue.

Exports carry a header line, but fields bind by position to a fixed schema, never
by header name.  A field that does not parse as its column type becomes null
(PERMISSIVE mode), so one bad field never loses the rest of its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from encore.schemas import CATALOGUE, LISTENS


def _read_fixed_csv(spark: SparkSession, path: str, schema: T.StructType,
                    multi_line: bool) -> DataFrame:
    return (spark.read
            .schema(schema)
            .option("header", "true")
            .option("enforceSchema", "true")      # bind by position, ignore header names
            .option("mode", "PERMISSIVE")         # unparsable field -> null
            # An unquoted empty field is null, a quoted "" an empty string; a null
            # marker that never occurs in text keeps the two apart.
            .option("nullValue", "\u0000")
            .option("encoding", "UTF-8")
            .option("multiLine", str(multi_line).lower())
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_listens_csv(spark: SparkSession, path: str) -> DataFrame:
    """Listen exports: ``tid bigint, user_id, song_id string, listen_count double``.

    Listen lines never hold line breaks, so files stay splittable across tasks.
    """
    return _read_fixed_csv(spark, path, LISTENS, multi_line=False)


def read_songs_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Catalogue exports: ``mid bigint, song_id, title, release, artist_name string, year int``.

    Quoted titles may hold line breaks, so by default each file is parsed whole;
    the catalogue is small next to the listens.  Pass ``multi_line=False`` for
    exports known to be one entry per line, to split large files across tasks.
    """
    return _read_fixed_csv(spark, path, CATALOGUE, multi_line=multi_line)


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV files: text quoted, a null as an empty unquoted field.

    Blanks inside values are kept, so ids and titles read back unchanged.
    """
    (df.write.mode("overwrite")
       .option("header", "true")
       .option("encoding", "UTF-8")
       .option("quoteAll", "false")
       .option("escape", '"')
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
