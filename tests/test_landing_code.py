"""Large generated methods run uncompiled in the JVM, so the landing check keeps its own small."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from salesvault.sources.extracts import LINES_SCHEMA
from salesvault.sources.landing import check_lines


def test_code_of_the_landing_check_stays_small(spark, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        check_lines(spark.createDataFrame([], LINES_SCHEMA).repartition(2), layout=F.lit(17) + F.col("batch_id") * 0).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)) < 10_000
