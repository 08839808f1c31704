"""Pre-game forecasts, trained on the games before a cutoff and scored on the rest."""

from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.functions.dates import strict_date
from courtlake.models.features import build_game_examples, build_player_examples
from courtlake.schemas import Table
from courtlake.sources.scratch import materialize
from courtlake.sources.store import TableStore, new_write_id

MODEL_SCORES = Table(
    "model_score",
    {
        "model_path": "string",
        "metric": "string",
        "scored_rows": "bigint",
        "model": "double",
        "baseline": "double",
    },
    format="json",
)


def predict_win_probabilities(
    store: TableStore, games: DataFrame, team_games: DataFrame, cutoff: date | str
) -> DataFrame:
    """Predict home win probabilities for games on or after ``cutoff`` using logistic regression.

    The model is saved to ``store`` with its log loss and that of the baseline, the training home
    win rate. If the training set lacks either class, no model is fit and the baseline is used.
    """
    examples = materialize(build_game_examples(games, team_games))
    train_df, test_df = _split_train_test(examples, cutoff)
    base_rate, has_both_classes = train_df.selectExpr(
        "nvl(avg(label), 0.5D)", "var_pop(label) > 0"
    ).first()
    if not has_both_classes:
        path, probability = None, F.lit(base_rate)
    else:
        estimator = LogisticRegression(regParam=0.01, tol=1e-9)
        path, model = _train_and_reload(store, "win_probability", estimator, train_df)
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    scored = test_df.select(
        "game_id",
        "game_date",
        F.col("label").alias("home_win"),
        _round_and_clip_probability(probability).alias("home_win_probability"),
    )
    eval_df = scored.filter("home_win IS NOT NULL").withColumn(
        "base_rate", _round_and_clip_probability(F.lit(base_rate))
    )
    losses = [
        f"-avg(ln(abs(1 - home_win - {p})))"
        for p in ("home_win_probability", "base_rate")
    ]
    _log_metrics(store, path, "log_loss", eval_df, *losses)
    return scored


def forecast_points(
    store: TableStore,
    player_games: DataFrame,
    team_games: DataFrame,
    cutoff: date | str,
) -> DataFrame:
    """Forecast player points on or after ``cutoff``, with the ten-game average as a baseline.

    The linear regression model is saved to ``store`` with its RMSE and that of the baseline.
    """
    examples = materialize(build_player_examples(player_games, team_games))
    train_df, test_df = _split_train_test(examples, cutoff)
    if train_df.isEmpty():
        path = None
        test_df = test_df.withColumn("prediction", F.col("baseline_points"))
    else:
        estimator = LinearRegression(regParam=0.01, solver="normal")
        path, model = _train_and_reload(store, "points_forecast", estimator, train_df)
        test_df = model.transform(test_df)
    scored = test_df.selectExpr(
        "game_id",
        "player_id",
        "label AS points",
        "baseline_points",
        "greatest(prediction, 0) AS predicted_points",
    )
    errors = [
        f"sqrt(avg(power({p} - points, 2)))"
        for p in ("predicted_points", "baseline_points")
    ]
    _log_metrics(
        store,
        path,
        "rmse",
        scored.dropna(subset=["points", "baseline_points"]),
        *errors,
    )
    return scored


def _split_train_test(
    examples: DataFrame, cutoff: date | str
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled examples before the cutoff and all examples on or after it."""
    examples = examples.withColumn("features", array_to_vector("inputs"))
    is_before_cutoff = F.col("game_date") < strict_date(cutoff)
    return examples.filter(is_before_cutoff & F.isnotnull("label")), examples.filter(
        ~is_before_cutoff
    )


def _round_and_clip_probability(probability: Column) -> Column:
    """Round to six decimals and clip to [0.000001, 0.999999].

    Rounding also masks floating-point noise in the fit, which varies with summation order.
    """
    return F.least(
        F.greatest(F.round(probability, 6), F.lit(0.000001)), F.lit(0.999999)
    )


def _train_and_reload(
    store: TableStore, name: str, estimator: Estimator, train_df: DataFrame
) -> tuple[str, Model]:
    """Fit, save and reload a model, so reported results come from the deployable artifact."""
    path = f"{store.root}/{name}/model={new_write_id()}"
    model = estimator.fit(train_df)
    model.save(path)
    return path, type(model).load(path)


def _log_metrics(
    store: TableStore,
    path: str | None,
    metric: str,
    df: DataFrame,
    model_expr: str,
    baseline_expr: str,
) -> None:
    scores = df.selectExpr(
        "count(*) AS scored_rows",
        f"{model_expr} AS model",
        f"{baseline_expr} AS baseline",
    )
    metadata = {"model_path": F.lit(path), "metric": F.lit(metric)}
    with store.change() as txn:
        txn.append(MODEL_SCORES, scores.withColumns(metadata))
