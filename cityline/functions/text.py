"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(col: Column | str) -> Column:
    """Upper-case a letter at the start or after a space, lower-case every other letter.

    Only the space character separates words (``del-valle`` gives ``Del-valle``); nothing is
    trimmed. Spark's ``initcap`` has exactly these semantics and stays inside generated code.
    """
    return F.initcap(col)
