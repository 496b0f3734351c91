"""Model comparisons look the holdout rows up once and read their stored scores after that."""

from __future__ import annotations

import pytest

from clickflow.operators import evaluation
from clickflow.operators.model import ClickModel
from clickflow.plans import evaluation as reports
from clickflow.plans import history, retraining, training, tuning


@pytest.mark.parametrize("compare", [
    tuning.cross_validated_metrics, tuning.regularization_search, tuning.compare_interest_encodings,
    history.train_with_click_history, retraining.retrain_and_promote,
])
def test_metrics_read_rows_that_are_looked_up(spark, sf0001, monkeypatch, compare):
    plans, roc_auc = [], evaluation.roc_auc

    def watched(scored, *args, **named):
        plans.append(scored._jdf.queryExecution().executedPlan().toString())
        return roc_auc(scored, *args, **named)

    monkeypatch.setattr(evaluation, "roc_auc", watched)
    assert compare(spark, sf0001).count() > 1
    assert plans and not any("Join" in plan for plan in plans)


def test_reports_share_one_scoring_of_the_holdout(spark, sf0001, monkeypatch):
    scored, score = [], ClickModel.score
    monkeypatch.setattr(ClickModel, "score", lambda *args, **named: scored.append(1) or score(*args, **named))
    metrics = {r.metric: r.value for r in training.train_click_model(spark, sf0001).collect()}
    cells = {f"cm_{r.actual:.0f}_{r.predicted:.0f}": r.n for r in reports.confusion_matrix(spark, sf0001).collect()}
    assert cells == {name: metrics[name] for name in cells} and len(cells) == 4
    assert reports.weighted_recall(spark, sf0001).first().value == pytest.approx(metrics["weighted_recall"])
    assert len(scored) == 1
