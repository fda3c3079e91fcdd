"""Table readers.

``load`` reads a project table (one parquet dataset per name inside a folder)
with its declared schema, so the scan never infers types and Catalyst can push
filters and column pruning into the parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import schemas

# Stands for '' while delimited text is read, as Spark would turn '' into null.
EMPTY = "\x00"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema when one exists."""
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    header: bool = True,
) -> DataFrame:
    """Delimited text with a given column list (e.g. ';'-separated latin-1 exports).

    Quoted fields may hold separators, doubled quotes and line breaks.  A field without text
    is null, a quoted one without text is ''.  White space is kept.
    """
    rows = (
        spark.read.option("sep", sep)
        .option("encoding", encoding)
        .option("header", header)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("emptyValue", EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})


def read_csv(spark: SparkSession, path: str, infer: bool = False, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header row; all strings unless ``infer`` or a ``schema`` is given."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; inferred unless a schema is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_labelled_texts(spark: SparkSession, labels_path: str, text_dir: str, id_col: str = "id") -> DataFrame:
    """A tab-separated label table joined with one text file per record.

    Each file in ``text_dir`` holds one record whose id is the file name without
    its extension; its whole text is read as one value with line breaks turned
    into spaces.  Returns the label columns plus ``text`` (null where no file).
    """
    labels = spark.read.option("sep", "\t").option("header", True).csv(labels_path)
    texts = spark.read.text(text_dir, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1).alias(id_col),
        F.regexp_replace("value", r"\r?\n", " ").alias("text"),
    )
    return labels.join(texts, id_col, "left")
