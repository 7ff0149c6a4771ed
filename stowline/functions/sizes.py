"""Human-readable formatting of byte counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, concat, get, lit

SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def size_text(size: Column) -> Column:
    """Format bytes in the smallest unit with a value <= 1024, rounded half-even to one decimal: 1280 is ``1.2 KB``."""
    unit_index = sum(
        (size > 1024**power).cast("int") for power in range(1, len(SIZE_UNITS))
    )
    scaled = size.cast("decimal(19,0)") / F.pow(lit(1024), unit_index).cast(
        "decimal(13,0)"
    )
    unit = get(lit(list(SIZE_UNITS)), unit_index)
    return concat(bround(scaled, 1).cast("string"), lit(" "), unit)
