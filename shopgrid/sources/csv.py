"""Delimited text with a header line, quoted fields and doubled quotes inside them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a quoted empty field while parsing, so that it stays an empty string while an
# unquoted empty field becomes null.
_QUOTED_EMPTY = "\u0000"

WHOLE = r"^[+-]?\d+$"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def infer_types(texts: DataFrame) -> T.StructType:
    """The type of each text column from all its values, in one aggregate.

    Whole numbers give ``bigint``, other numbers ``double``, anything else ``string``; dates stay
    text. A column without values is ``double``.
    """
    columns = texts.columns
    aggs = []
    for i, c in enumerate(columns):
        whole = F.when(F.col(c).isNotNull(), F.col(c).rlike(WHOLE) & F.col(c).try_cast("bigint").isNotNull())
        aggs += [F.bool_and(whole).alias(f"_whole{i}"), F.bool_and(F.col(c).rlike(NUMBER)).alias(f"_number{i}")]
    row = texts.agg(F.count("*").alias("_rows"), *aggs).first()
    kinds = [
        T.LongType() if row[f"_whole{i}"] else T.StringType() if row[f"_number{i}"] is False else T.DoubleType()
        for i in range(len(columns))
    ]
    return T.StructType([T.StructField(c, kind) for c, kind in zip(columns, kinds)])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens: tuple[str, ...] | Mapping[str, tuple[str, ...]] = (),
    sep: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Reads UTF-8 delimited text into typed columns, keeping text exactly as written.

    A doubled quote inside a quoted field is one quote (``escape='"'``), so a field such as
    ``"Mall ""A, B"" x"`` stays one field. An empty unquoted field is null and ``""`` is an empty
    string. Extra null tokens (such as ``NA``), for all columns or by column name, are matched on
    the raw text before typing, so a token in a numeric column is a null rather than a parse error.
    Leading and trailing spaces are kept. Fields are parsed as text and then cast, so a value that
    does not fit its declared type fails the job instead of turning silently into null. Without a
    schema the types come from the values (see ``infer_types``), which reads the text once more.

    Quoted fields may hold line breaks, so one task reads each file; with ``line_breaks=False``
    large files are split among tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("emptyValue", _QUOTED_EMPTY)
        .option("mode", "FAILFAST")
        .option("multiLine", line_breaks)
    )
    names = schema.names if schema is not None else reader.csv(path).columns
    raw = reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in names])).csv(path)

    def text(name: str) -> F.Column:
        tokens = null_tokens.get(name, ()) if isinstance(null_tokens, Mapping) else null_tokens
        value = F.when(F.col(name) == _QUOTED_EMPTY, F.lit(""))
        if tokens:
            value = value.when(F.col(name).isin(*tokens), F.lit(None).cast("string"))
        return value.otherwise(F.col(name)).alias(name)

    texts = raw.select(*[text(name) for name in names])
    typed = schema if schema is not None else infer_types(texts)
    return texts.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.nullif(f.name, F.lit("")).cast(f.dataType).alias(f.name)
            for f in typed.fields
        ]
    )
