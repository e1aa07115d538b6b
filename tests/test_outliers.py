import pandas as pd
from pyspark.sql import functions as F

from lineqa.operators import outliers


def test_each_row_is_scored_once(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    @F.pandas_udf("double")
    def counted(x: pd.Series) -> pd.Series:
        scored.add(len(x))
        return x

    monkeypatch.setattr(outliers, "isolation_scores", lambda rows, *how: rows.withColumn("_score", counted("x")))
    frame = spark.range(200).select("id", F.col("id").cast("double").alias("x"))
    found = outliers.isolation_outliers(frame, ["x"], key="id", trees=2).where("is_outlier = 1").collect()
    assert [r.id for r in found] == [198, 199] and scored.value == 200
