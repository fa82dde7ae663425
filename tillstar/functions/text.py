"""Text renderings of values, as used inside row fingerprints and surrogate keys.

All builders return JVM-side ``Column`` expressions, so they run inside
whole-stage codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions._cols import as_col

# Stand-in text for a null part of a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def normalize_text(c) -> Column:
    """Null to empty, leading and trailing spaces removed, upper-cased.

    Spark's ``upper`` applies the full Unicode mapping, so ``ß`` becomes ``SS``.
    """
    return F.upper(F.trim(F.coalesce(as_col(c), F.lit(""))))


def plain_number_text(c) -> Column:
    """A double as the shortest plain decimal that reads back as the same value.

    ``6.0`` gives ``6``, ``2.5`` gives ``2.5``, ``1.0E7`` gives ``10000000`` and
    ``1.0E-7`` gives ``0.0000001``: no exponent, no trailing zeros or point.
    Whole numbers print through bigint. Others use Spark's cast, which is
    Java's shortest representation; when that has an exponent, its digits are
    moved to where the exponent puts the point.
    """
    x = as_col(c)
    s = x.cast("string")
    whole = (x == F.rint(x)) & (F.abs(x) < F.lit(1e15))
    part = lambda group: F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", group)
    fraction = F.regexp_replace(part(3), "0+$", "")
    digits = F.concat(part(2), fraction)
    exponent = part(4).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.concat(digits, F.repeat(F.lit("0"), exponent - F.length(fraction)))
    between = F.concat(F.substring(digits, F.lit(1), exponent + 1), F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))
    plain = F.when(exponent < 0, small).when(exponent >= F.length(fraction), large).otherwise(between)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(whole, x.cast("bigint").cast("string"))
        .when(~s.contains("E"), s)
        .otherwise(F.concat(part(1), plain))
    )


def iso_second_text(c) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss``, any fraction of a second dropped."""
    return F.date_format(as_col(c), "yyyy-MM-dd'T'HH:mm:ss")


def money_text(c) -> Column:
    """A price rounded half away from zero to two decimals, printed with two.

    ``1.005`` gives ``1.01`` and ``-3.5`` gives ``-3.50``. Spark converts the
    double through its shortest decimal text before rounding, which is what
    makes ``1.005`` round up.
    """
    return as_col(c).cast("decimal(38,2)").cast("string")


def hash_fields(sep: str, *cols) -> Column:
    """Lower-case hex MD5 of the fields joined by ``sep``; null fields are skipped
    together with their separator."""
    return F.md5(F.concat_ws(sep, *[as_col(c) for c in cols]))


def surrogate_key(*cols) -> Column:
    """MD5 of the fields' text joined by ``-``, a null part written as
    ``_dbt_utils_surrogate_key_null_``. Pass numbers already rendered as text."""
    parts = [F.coalesce(as_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
