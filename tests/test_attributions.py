"""Image attributions add up to the difference in defect probability."""

import pytest

from lineqa.operators.images import score_attributions
from lineqa.plans import images


def test_cells_share_the_score_difference(spark):
    cells = spark.createDataFrame([("clear", [0.0] * 4), ("spot", [0.02, 0.0, 0.0, 0.0]), ("black", [0.25] * 4)],
                                  "path string, cells array<double>")
    out = {r["path"]: r for r in score_attributions(cells, cells.where("path = 'clear'"), 2).collect()}
    assert out["clear"]["attribution"] == [0.0] * 4
    assert out["spot"]["attribution"] == pytest.approx([0.4, 0, 0, 0])
    assert out["black"]["attribution"] == pytest.approx([0.25] * 4)


def test_total_follows_the_scored_probability(spark, sf0001):
    scores = {r["path"]: r["defect_probability"] for r in images.image_score(spark, sf0001).collect()}
    rows = images.attributions(spark, sf0001).collect()
    offsets = {round(scores[r["path"]] - r["total"], 9) for r in rows}
    assert len(rows) == len(scores) and len(offsets) == 1
    assert all(sum(r["attribution"]) == pytest.approx(r["total"], abs=1e-9) for r in rows)


def test_scale_is_worked_out_once_per_image(spark, scratch):
    """Summing an image's cells again for each of them would make the work grow with their square."""
    spark.createDataFrame([("spot", [0.02, 0.0, 0.0, 0.0])], "path string, cells array<double>").write.parquet(f"{scratch}/cells")
    cells = spark.read.parquet(f"{scratch}/cells")
    plan = score_attributions(cells, cells, 2)._jdf.queryExecution().optimizedPlan().toString()
    per_cell = plan[plan.index("zip_with("):].split(" AS attribution")[0]
    assert "aggregate(" not in per_cell
