"""Gap-free sequential keys over a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead, rows are cut into ordered buckets by quantiles of the
leading sort key, numbered inside each bucket in parallel, and shifted by
the running total of the bucket sizes. Equal leading keys always share a
bucket, so the result equals a global ``row_number``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered by one task; bucket boundaries come from quantiles, so
# buckets are about this size whatever the key distribution.
ROWS_PER_BUCKET = 2_000_000


def sequential_key(
    df: DataFrame,
    lead: str,
    order: Sequence[Column],
    key_name: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Number rows 1..n in ``order`` and put the number first as ``key_name``.

    ``lead`` names a numeric column whose ascending order (nulls last) is the
    first term of ``order``. Pass a DataFrame that is cheap to scan several
    times (written or checkpointed): it is counted, sampled and numbered.
    """
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    lead_value = F.col(lead).cast("double")
    if buckets == 1:
        bucket = F.lit(0)
    else:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = sorted(set(df.approxQuantile(lead, probs, 1.0 / (4 * buckets))))
        edges = F.array(*[F.lit(float(b)) for b in bounds])
        # Buckets rise with the leading key; nulls sort last, so they get the
        # bucket after the highest one.
        bucket = F.when(lead_value.isNull(), F.lit(len(bounds) + 1)).otherwise(
            F.size(F.filter(edges, lambda b: b <= lead_value))
        )
    bucketed = df.withColumn("_bucket", bucket)
    sizes = bucketed.groupBy("_bucket").count()
    # At most ``buckets + 1`` rows: small by construction, safe to broadcast.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("count").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = bucketed.withColumn("_n", within).join(F.broadcast(offsets), "_bucket")
    return numbered.select(
        (F.col("_offset") + F.col("_n")).cast("bigint").alias(key_name),
        *df.columns,
    )
