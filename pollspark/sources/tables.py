"""Source readers with fixed schemas.

Tables are read with the schema of ``pollspark.schemas`` instead of an
inferred one, so a malformed file fails at read time rather than producing
silently different types, and column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pollspark.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def read_csv_table(spark: SparkSession, path: str, name: str, *, multi_line: bool = False,
                   scrutin: str | None = None) -> DataFrame:
    """Read delivery files in CSV layout: header, UTF-8 (a byte-order mark is
    accepted), quotes doubled inside quoted fields, ISO dates.

    ``multi_line`` allows line breaks inside quoted fields; it makes each file
    a single split, so leave it off for large files without such fields.

    Columns are found by their header names, in any order; all files of one
    call must share a header. Published files lack the delivery columns, so
    ``fichier``, ``ligne`` and ``recu_le`` then come from the file itself (its
    name, the line where a row stands if no field spans lines, and its
    modification time) and ``scrutin`` from the argument. Any other missing
    column is an error.
    """
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": multi_line}
    header = spark.read.options(**options).csv(path).columns
    as_text = StructType([StructField(c, StringType()) for c in header])
    rows = spark.read.schema(as_text).options(**options, enforceSchema=False).csv(path)
    given = {"fichier": F.col("_metadata.file_name"),
             "recu_le": F.col("_metadata.file_modification_time").cast("timestamp_ntz")}
    if scrutin is not None:
        given["scrutin"] = F.lit(scrutin)
    wanted = SOURCE_SCHEMAS[name]
    missing = [f.name for f in wanted if f.name not in (*header, *given, "ligne")]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    rows = rows.select(*header, *[c.alias(n) for n, c in given.items() if n not in header],
                       F.monotonically_increasing_id().alias("_order"))
    if "ligne" in wanted.names and "ligne" not in header:
        in_file = Window.partitionBy("fichier").orderBy("_order")
        rows = rows.withColumn("ligne", F.row_number().over(in_file) + 1)
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in wanted])


def read_delivery_stream(spark: SparkSession, folder: str, name: str, *,
                         files_per_batch: int | None = None,
                         file_format: str = "parquet") -> DataFrame:
    """Stream the delivery files dropped into ``folder``, oldest file first.

    Spark's file source remembers in its checkpoint which files it has read,
    so a file is consumed once even across restarts.
    """
    reader = (spark.readStream.schema(SOURCE_SCHEMAS[name])
              .option("latestFirst", False).option("recursiveFileLookup", True))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        # a file whose header has other names or another order stops the stream
        reader = (reader.option("header", True).option("quote", '"')
                  .option("escape", '"').option("enforceSchema", False))
    return reader.format(file_format).load(folder)
