"""Principal components from subspace iteration against a dense NumPy eigen-decomposition."""

import numpy as np

from equity_panel.jobs import common, reports

from conftest import data_dir


def test_principal_components_match_dense_eigenvectors(spark):
    root = data_dir("sf0.01")
    got = reports.principal_components(spark, root, k=2).toPandas()
    pdf = common.returns(spark, root).select("ticker", "date", "return_1").toPandas().dropna()
    pdf["x"] = pdf["return_1"] - pdf.groupby("ticker")["return_1"].transform("mean")
    panel = pdf.pivot(index="date", columns="ticker", values="x").fillna(0.0)
    cov = panel.to_numpy().T @ panel.to_numpy() / (len(panel) - 1)
    evals, evecs = np.linalg.eigh(cov)
    for c in (1, 2):
        want = evecs[:, -c]
        want = want if want.sum() >= 0 else -want
        g = got[got["component"] == c].set_index("ticker").loc[panel.columns]
        assert np.allclose(g["loading"].to_numpy(), want, atol=1e-4)
        assert np.isclose(g["variance"].iloc[0], evals[-c], rtol=1e-4)
