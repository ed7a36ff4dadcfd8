"""Column-expression helpers; every function returns a ``Column``."""

from chargegrid.functions.casts import (
    day_first_date,
    lenient_boolean,
    lenient_decimal,
    lenient_integer,
    month_from_parts,
)
from chargegrid.functions.decimals import div_round_half_up
from chargegrid.functions.text import clean, upper_clean
from chargegrid.functions.timeutil import utc_date

__all__ = [
    "clean",
    "upper_clean",
    "lenient_integer",
    "lenient_decimal",
    "lenient_boolean",
    "day_first_date",
    "month_from_parts",
    "div_round_half_up",
    "utc_date",
]
