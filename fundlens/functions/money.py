"""Money and count text from holdings files to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holdings measures are kept exact so sums do not depend on partition order.
MONEY_DECIMAL = "decimal(24,6)"

# After '$' and ',' are removed: optional sign, digits, optional fraction,
# optional exponent. Anything else (white space, '-', '(5)', '12%', 'NaN',
# '1d', '') is unreadable.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_money(text: Column | str) -> Column:
    """'$7,882,172.16' -> 7882172.16, '-$5.50' -> -5.5; unreadable text -> NULL."""
    c = F.col(text) if isinstance(text, str) else text
    stripped = F.translate(c, "$,", "")
    return F.when(stripped.rlike(_NUMBER), stripped.try_cast(MONEY_DECIMAL))
