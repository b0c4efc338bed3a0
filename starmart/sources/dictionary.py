"""Reading the data dictionary's own files.

The dictionary ships its lists as semicolon-separated text with a byte-order mark, and ends
records with a bare carriage return. A file may hold one list, or several side by side with
an empty column between them, the shorter ones followed by empty fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from starmart.functions import null_if_missing

BRAND_LIST = {"Variable": "variable", "Marca": "marca", "Tipo": "tipo", "Categoria": "categoria"}
CANTON_LIST = {"CÓDIGO": "codigo", "DESCRIPCIÓN": "descripcion", "PROVINCIA": "provincia", "TIPO": "tipo"}
CODE_LISTS = {"Variable": "variable", "Valor": "valor", "Definición": "definicion"}


def read_dictionary(spark: SparkSession, path: str, headers: Mapping[str, str], *, optional: bool = False) -> DataFrame:
    """One list of a dictionary file, every field as the text it is written as.

    ``headers`` maps the list's headers to column names; other columns of the file belong to
    other lists. Missing-value tokens become null, and records with only nulls are left out, also
    those that a longer list beside this one leaves empty. An ``optional`` file that does not exist
    gives an empty table; any other failure fails the job, and so does a header that is not there.
    """
    try:
        stored = (
            spark.read.option("header", "true")
            .option("sep", ";")
            .option("escape", '"')
            .option("lineSep", "\r")
            # Quoted values may hold line breaks of their own.
            .option("multiLine", "true")
            .csv(path)
        )
    except AnalysisException as error:
        if not optional or "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], StructType([StructField(name, StringType()) for name in headers.values()]))
    columns = [null_if_missing(F.col(f"`{header}`")).alias(name) for header, name in headers.items()]
    return stored.select(*columns).dropna(how="all")
