"""Words of a text by ASCII rules, as Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII characters that are neither digits nor letters; they separate words.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def word_array(text: Column) -> Column:
    """Words of ``text``: runs of digits, letters and non-ASCII characters.

    Only A-Z are lower-cased, so other letters keep their case.  A null or
    empty text has no words.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), SEPARATORS + string.ascii_uppercase,
                        " " * len(SEPARATORS) + string.ascii_lowercase)
    return F.array_remove(F.split(plain, " "), "")
