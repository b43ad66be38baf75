"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillcast.sources.tables import table_path

# Words are runs of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD_ENDS = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def whole_text(column: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Inside another lambda the optimiser may otherwise copy ``value`` to where
    it is used and compute it again for every element.
    """
    return F.transform(F.array(value), body)[0]
