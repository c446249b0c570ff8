"""Near copies, the strict extractor and the learned layer classifier."""

from __future__ import annotations

import itertools

from lakemap.operators import strict


def _base(i):
    cols = ", ".join(f"t0.col_{j}" for j in range(25))
    return f"SELECT {cols} FROM silver.src_{i} t0 JOIN gold.dim_{i} d ON t0.id = d.id"


def test_strict_refs(spark):
    cases = [
        ("SELECT * FROM bronze.a, bronze.b WHERE x = 'from gold.fake'", ["bronze.a", "bronze.b"]),
        ('WITH c AS (SELECT * FROM "Silver"."S") SELECT * FROM c JOIN gold.g', ["gold.g", "silver.s"]),
        ("SELECT EXTRACT(YEAR FROM SYSDATE) FROM erp.t -- JOIN x.y", ["erp.t"]),
        ("SELECT * FROM `gold`.`k` t0 LEFT JOIN silver.m j ON 1=1", ["gold.k", "silver.m"]),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(strict.strict_refs("t")).collect()]
    assert got == [refs for _, refs in cases]
