"""Model scoring, evaluation, encoder fitting and training against direct computations."""

import numpy as np

from salarium import jobs
from salarium.schemas import MODEL_FEATURES


def test_train_matches_numpy_least_squares(spark, odd):
    feats = jobs.featurize_salary_records(spark, odd).toPandas()
    x = np.column_stack([np.ones(len(feats))] + [feats[c].astype(float) for c in MODEL_FEATURES])
    y = feats["label"].astype(float).to_numpy()
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    weights = {r.feature: r.weight for r in jobs.train_salary_model(spark, odd).collect()}
    w = np.array([weights["intercept"]] + [weights[c] for c in MODEL_FEATURES])
    sse, best_sse = ((x @ w - y) ** 2).sum(), ((x @ best - y) ** 2).sum()
    assert sse <= best_sse * (1 + 1e-9)


def test_evaluate_matches_numpy(spark, odd):
    scored = jobs.score_salary_records(spark, odd).toPandas()
    r = scored["residual"].to_numpy()
    a = scored["actual"].astype(float).to_numpy()
    row = jobs.evaluate_salary_model(spark, odd).first()
    assert row.jobs == len(r)
    assert np.isclose(row.rmse, np.sqrt((r**2).mean()))
    assert np.isclose(row.mae, np.abs(r).mean())
    assert np.isclose(row.r2, 1 - (r**2).sum() / ((a - a.mean()) ** 2).sum())


def test_fit_encoders_sorted_codes(spark, odd):
    enc = jobs.fit_label_encoders(spark, odd).toPandas()
    for _, group in enc.groupby("column_name"):
        values = list(group.sort_values("code")["value"])
        assert values == sorted(values, key=lambda v: [ord(ch) for ch in v])
        assert list(group.sort_values("code")["code"]) == list(range(len(values)))


def test_rescore_log_rows(spark, odd):
    from salarium.sources.tables import read_table

    out = jobs.rescore_prediction_log(spark, odd)
    assert out.count() == read_table(spark, odd, "prediction_log").count()
    assert out.filter("work_year IS NULL AND rescored_salary IS NOT NULL").count() == 0
