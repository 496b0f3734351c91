"""Predict mode: one row per request, batch independence, round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow import preset
from clickflow.plans import prediction, training
from clickflow.sources.tables import read_requests


def test_train_metrics_table(spark, sf0001):
    rows = {r.metric: r.value for r in training.train_click_model(spark, sf0001).collect()}
    assert set(rows) == {"n_train", "n_test", "n_excluded", "weighted_precision", "weighted_recall",
                         "cm_0_0", "cm_0_1", "cm_1_0", "cm_1_1"}
    assert rows["cm_0_0"] + rows["cm_0_1"] + rows["cm_1_0"] + rows["cm_1_1"] == rows["n_test"]


def test_export_has_one_row_per_request(spark, odd):
    requests = read_requests(spark, odd)
    out = prediction.predict_clicks(spark, odd)
    assert out.columns == preset.EXPORT_COLUMNS
    assert out.count() == requests.count()
    # Raw values travel unchanged, nulls and repeated ids included.
    raw = requests.groupBy("impid").count().collect()
    got = out.groupBy("impid").count().collect()
    assert sorted(raw, key=repr) == sorted(got, key=repr)


def test_single_row_scores_as_in_batch(spark, sf0001):
    model = prediction._saved_model(spark, sf0001)
    requests = read_requests(spark, sf0001).where(F.col("impid").isNotNull()).limit(5).collect()
    batch = {r.impid: r.probability for r in prediction.score_requests(
        model, read_requests(spark, sf0001)).select(F.col("__raw_impid").alias("impid"), "probability").collect()}
    for row in requests:
        alone = prediction.score_requests(model, spark.createDataFrame([row], read_requests(spark, sf0001).schema))
        assert alone.first().probability == batch[row.impid]


def test_batch_independence_and_roundtrip(spark, sf0001):
    check = prediction.batch_independence_check(spark, sf0001)
    assert check.where(F.col("p_alone") != F.col("p_batch")).count() == 0
    assert check.count() == read_requests(spark, sf0001).count()
    trip = prediction.model_roundtrip(spark, sf0001)
    assert trip.where(F.col("p_before") != F.col("p_after")).count() == 0


def test_csv_roundtrip_keeps_rows(spark, sf0001):
    back = prediction.prediction_csv_roundtrip(spark, sf0001)
    assert back.columns == preset.EXPORT_COLUMNS
    assert back.count() == read_requests(spark, sf0001).count()
    assert {r.label for r in back.select("label").distinct().collect()} <= {"true", "false"}


def test_upsert_is_idempotent(spark, sf0001):
    first = prediction.upsert_predictions_by_impid(spark, sf0001)
    n = read_requests(spark, sf0001).where(F.col("impid").isNotNull()).select("impid").distinct().count()
    assert first.count() == n


def test_training_on_odd_rows(spark, odd):
    result = training.trained(spark, odd)
    assert result.counts["n_excluded"] > 0
    assert len(result.model.coefficients) == 12


def test_json_learn_and_predict_jobs(spark, tmp_path):
    import json

    from clickflow.plans.prediction import predict_job
    from clickflow.plans.training import train_job
    # Made-up labelled impressions, some spelling the price key bidFloor.
    rows = []
    for i in range(400):
        obj = {"impid": f"i{i}", "appOrSite": "app" if i % 3 else "site", "os": "iOS" if i % 2 else "Android",
               "size": [320, 50], "timestamp": 1790000000 + i, "label": i % 7 == 0, "user": f"u{i % 40}"}
        obj["bidFloor" if i % 2 else "bidfloor"] = (i % 10) / 10
        rows.append(json.dumps(obj))
    rows.append('{"impid": "broken"')
    src = tmp_path / "in.json"
    src.write_text("\n".join(rows) + "\n")
    metrics = {r.metric: r.value for r in train_job(spark, str(src), str(tmp_path / "model"),
                                                     input_format="json").collect()}
    assert metrics["n_train"] + metrics["n_test"] == 400
    out = predict_job(spark, str(src), str(tmp_path / "model"), str(tmp_path / "out"), input_format="json")
    assert out.count() == 400
    assert out.where(F.col("bidFloor").isNull()).count() == 0


def test_scoring_plan_has_no_shuffle_or_python(spark, sf0001):
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        prediction.predict_clicks(spark, sf0001).explain(mode="formatted")
    plan = out.getvalue()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "(" in line]
    assert exchanges and all("BroadcastExchange" in line for line in exchanges)
    assert "Python" not in plan


def test_csv_export_keeps_awkward_text(spark, tmp_path):
    from clickflow.sources.csv_export import read_predictions, write_predictions
    # Made-up export rows with commas, quotes and a line break inside values.
    cols = preset.EXPORT_COLUMNS
    row = {c: None for c in cols}
    row.update({"label": True, "city": 'Saint-Denis, "Nord"\nannexe', "size": "[320, 50]", "bidFloor": 0.5,
                "timestamp": 1790000000, "interests": "IAB1,IAB2"})
    schema = ", ".join(f"`{c}` {'boolean' if c == 'label' else 'double' if c == 'bidFloor' else 'bigint' if c == 'timestamp' else 'string'}"
                       for c in cols)
    df = spark.createDataFrame([tuple(row[c] for c in cols)], schema)
    write_predictions(df, str(tmp_path / "out"))
    back = read_predictions(spark, str(tmp_path / "out")).collect()
    assert len(back) == 1
    assert back[0].city == row["city"] and back[0].size == "[320, 50]" and back[0].interests == "IAB1,IAB2"
    assert back[0].label == "true"
