"""Score forms with a saved model, flagging those that fail validation instead of raising an error."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.learning.recipe import Model, Recipe
from tallyforge.learning.tasks import Regression
from tallyforge.learning.training import ensure_trained
from tallyforge.operators.cleaning import validate
from tallyforge.operators.schema import build_ddl
from tallyforge.sources.store import publish_tables
from tallyforge.sources.tables import create_small_dataframe


def load_and_report_model(
    recipe: Recipe, spark: SparkSession, data_dir: str, root: str, model_dir: str | None
) -> Model:
    """Load the model from ``model_dir`` and publish its name and test metrics as ``model`` under ``<root>/reports``.

    Raise an error if the directory has no model. Without a ``model_dir``, train a model under ``root`` on first use.
    """
    model = Model.load(
        spark,
        recipe,
        model_dir or ensure_trained(recipe, spark, data_dir, f"{root}/model"),
    )
    metric_names = (
        ["rmse", "r2"] if isinstance(recipe.task, Regression) else ["accuracy"]
    )
    summary_row = (model.candidate, *map(model.measures.get, metric_names))
    summary_df = create_small_dataframe(
        spark, [summary_row], build_ddl(string=["model"], double=metric_names)
    )
    publish_tables(spark, f"{root}/reports", {"model": summary_df})
    return model


def score_forms(
    forms_df: DataFrame,
    key_col: str,
    rules: Mapping[str, Column],
    derive_features: Callable[[DataFrame], DataFrame],
    model: Model,
    outputs: Mapping[str, Column],
) -> DataFrame:
    """Return each form's key, ``is_valid``, ``outputs`` and ``errors``. Outputs are null for invalid forms.

    ``derive_features`` builds the model inputs. Output expressions can reference those and the model's predictions.
    """
    scored_df = model.score(derive_features(validate(forms_df, rules)))
    output_cols = (
        F.when(F.col("is_valid"), expr).alias(name) for name, expr in outputs.items()
    )
    return scored_df.select(key_col, "is_valid", *output_cols, "errors")
