"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.arguments import ColumnOrName, as_column


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))
