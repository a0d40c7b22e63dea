"""Numeric parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal text: optional sign, digits, optional fraction ('NaN', '' and
#: '1e5' are not decimal text).
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

#: Integer text: digits only.
DIGITS_TEXT = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_TEXT), F.lit(False))


def is_digits(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(DIGITS_TEXT), F.lit(False))


def decimal_text_value(c) -> Column:
    """The double value of decimal text, NULL for anything else."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def digits_value(c) -> Column:
    """The bigint value of digits-only text, NULL for anything else."""
    c = _col(c)
    return F.when(is_digits(c), c.try_cast("bigint"))


def format_decimal_comma(c, scale: int = 2) -> Column:
    """Fixed decimals with a comma as decimal mark and no grouping.

    ``format_number`` with a pattern rounds the exact binary value half to
    even (2.675 is stored just below and gives 2,67; 0.125 gives 0,12) and
    keeps NULL as NULL.
    """
    pattern = "0." + "0" * scale if scale > 0 else "0"
    text = F.expr(f"format_number({_sql(c)}, '{pattern}')") if isinstance(c, str) else \
        F.call_function("format_number", _col(c), F.lit(pattern))
    return F.translate(text, ".", ",")


def _sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def shortest_decimal_text(c) -> Column:
    """Shortest decimal text that reads back to the same double, no exponent.

    At least one digit follows the point ('1.0', '0.0001', '-0.25'); zero keeps
    its sign ('-0.0'); NaN and the infinities have no decimal text and give NULL.
    The cast to text may carry one digit too many, so one digit less is tried first.
    """
    c = _col(c)
    size = F.abs(c)
    text = size.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    power = F.when(text.contains("E"), F.substring_index(text, "E", -1)).otherwise("0").cast("int")
    exponent = power - F.length(F.substring_index(mantissa, ".", -1))
    digits = F.translate(mantissa, ".", "").try_cast("bigint")
    cut = F.call_function("div", digits, F.lit(10))
    forms = F.array(*(F.struct(d.cast("string").alias("digits"), e.alias("exponent"))
                      for d, e in ((cut, exponent + 1), (cut + 1, exponent + 1), (digits, exponent))))
    same = F.filter(forms, lambda x: F.concat_ws("E", x["digits"], x["exponent"].cast("string"))
                    .try_cast("double") == size)
    plain = F.get(F.transform(same, lambda x: _placed(x["digits"], x["exponent"])), F.lit(0))
    return F.when(c == 0, c.cast("string")) \
        .when(size < float("inf"), F.concat(F.when(c < 0, "-").otherwise(""), plain))


def _placed(digits: Column, exponent: Column) -> Column:
    """``digits`` times ten to the ``exponent`` as decimal text with a point."""
    whole = F.length(digits) + exponent
    return F.when(exponent >= 0, F.concat(digits, F.repeat(F.lit("0"), exponent), F.lit(".0"))) \
        .when(whole > 0, F.concat(F.substr(digits, F.lit(1), whole), F.lit("."),
                                  F.substr(digits, whole + 1))) \
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits))
