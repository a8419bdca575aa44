"""Text normalization that leaves non-ASCII characters unchanged."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only; ``upper`` would also turn ß into SS."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
