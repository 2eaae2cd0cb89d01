"""Tests that seeded training is reproducible across core counts. Each core count needs its own Spark process."""

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pandas as pd

from fitloom.ml.blocks import training_rows
from fitloom.ml.ensembles import ParallelLearners
from fitloom.ml.network import DenseNetwork
from fitloom.ml.trees import ForestClassifier
from fitloom.session import build_session
from fitloom.sources.generated import make_two_moons


def write_predictions(cores: str, path: str) -> None:
    spark = build_session("core counts", f"local[{cores}]")
    df = make_two_moons(spark, 5000).selectExpr(
        "row_no", "array(x1, x2) AS features", "int(y) AS label"
    )
    estimators = [
        ForestClassifier(max_depth=6, output="forest"),
        DenseNetwork(hidden=[8], epochs=3, output="network"),
    ]
    with training_rows(df.repartition(int(cores)), ["row_no"]) as train_df:
        scored_df = ParallelLearners(members=estimators).fit(train_df).transform(df)
    probabilities_df = scored_df.selectExpr(
        "row_no", "forest_probs[1] AS forest", "network_probs[1] AS network"
    )
    probabilities_df.orderBy("row_no").toPandas().to_parquet(path)


def test_forest_and_network_predictions_match_across_core_counts(request, tmp_path):
    def predict_in_subprocess(cores: str) -> pd.DataFrame:
        path = tmp_path / f"{cores}.parquet"
        command = [sys.executable, "-m", __name__, cores, path]
        subprocess.run(command, cwd=request.config.rootpath, check=True, timeout=600)
        return pd.read_parquet(path)

    with ThreadPoolExecutor() as pool:
        two_core_result, seven_core_result = pool.map(predict_in_subprocess, ["2", "7"])
    assert (
        two_core_result.forest.nunique() > 10 and two_core_result.network.nunique() > 10
    )
    pd.testing.assert_frame_equal(two_core_result, seven_core_result, rtol=0, atol=1e-6)


if __name__ == "__main__":
    write_predictions(*sys.argv[1:])
