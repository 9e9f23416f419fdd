"""Weather models: a rule-based outlook classifier and random forests for outdoor play, temperature and rainfall."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.columns import first_match, recode
from tallyforge.functions.dates import season
from tallyforge.functions.numeric import clip, is_finite
from tallyforge.learning import metrics
from tallyforge.learning.balancing import build_classification_set, build_regression_set
from tallyforge.learning.learners import Forest
from tallyforge.learning.predictors import Groves, load_predictor
from tallyforge.learning.preparation import (
    Derive,
    Impute,
    ImputeText,
    Preparation,
    Scale,
)
from tallyforge.learning.tasks import Oversampling
from tallyforge.learning.vectors import FEATURES, Assemble, named_importances
from tallyforge.operators.sampling import split
from tallyforge.operators.schema import conform_to_schema, build_ddl
from tallyforge.parallel import run_concurrently
from tallyforge.sources.csv_files import CsvLayout, read_csv
from tallyforge.sources.store import VersionedDirectory, publish_tables, write_tables
from tallyforge.sources.tables import read_deduplicated, spread, union_all
from tallyforge.workspace import materialize, resolve_output_dir

NUMERIC_COLUMNS = ("temperature", "humidity", "wind_speed", "pressure", "rainfall")
OBSERVED_CATEGORIES = ("area", "outlook", "windy")
CATEGORIES = ("season", *OBSERVED_CATEGORIES)
INPUT_SCHEMA = build_ddl(
    timestamp_ntz=["read_at"], double=NUMERIC_COLUMNS, string=OBSERVED_CATEGORIES
)
TRAINING_SCHEMA = f"reading_id long, {INPUT_SCHEMA}, play string"
PLAY_CLASSES = {"Yes": 1, "No": 0}


def heuristic_outlook() -> Column:
    """Predict the outlook from rainfall and humidity thresholds."""
    return first_match(
        [(F.col("rainfall") > 5, "Rainy"), (F.col("humidity") > 80, "Overcast")],
        "Sunny",
    )


@job
def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the outlook heuristic with per-class and average metrics, and publish the confusion matrix."""
    readings = read_deduplicated(
        spark,
        data_dir,
        "site_readings",
        "humidity",
        "weather.rainfall",
        "weather.outlook",
    )
    valid_df = readings.filter(
        F.col("outlook").isNotNull() & is_finite("humidity") & is_finite("rainfall")
    )
    predictions = valid_df.select(
        F.col("outlook").alias("actual"), heuristic_outlook().alias("predicted")
    )
    confusion_counts = materialize(metrics.confusion_counts(predictions))
    root = resolve_output_dir(spark, "classification_report", output_dir)
    publish_tables(
        spark, root, {"confusion_matrix": metrics.confusion_matrix(confusion_counts)}
    )
    return metrics.classification_report(confusion_counts)


@dataclass(frozen=True)
class Target:
    """Configuration for a regression forest that predicts ``column`` from all other inputs, output as ``estimate``."""

    column: str
    estimate: str
    forest: Forest
    oversampling: Oversampling | None = None

    @property
    def steps(self) -> tuple[Assemble]:
        """The preprocessing steps specific to this target."""
        return (
            Assemble(
                tuple(name for name in NUMERIC_COLUMNS if name != self.column),
                one_hot=CATEGORIES,
            ),
        )


TARGETS = (
    Target(
        "actual_play",
        "play_score",
        Forest(trees=150, depth=12, leaf_rows=4),
        Oversampling(),
    ),
    Target("temperature", "predicted_temperature", Forest(trees=100, depth=10)),
    Target("rainfall", "predicted_rainfall", Forest(trees=100, depth=10)),
)
SHARED_STEPS = (
    Derive(lambda: {"season": season("read_at")}),
    Impute(NUMERIC_COLUMNS, "mode"),
    ImputeText(CATEGORIES),
    Scale(NUMERIC_COLUMNS),
)


@dataclass(frozen=True)
class WeatherModel:
    """A shared preprocessor plus each target's preprocessor and forest, keyed by prediction column name."""

    shared: Preparation
    forests: Mapping[str, tuple[Preparation, Groves]]

    def score(self, observations: DataFrame) -> DataFrame:
        """Add the three predictions, the play label, and play score bounds based on the spread across trees."""
        df = _prepare_observations(
            conform_to_schema(observations.drop(*self.forests), INPUT_SCHEMA),
            self.shared,
        )
        for prediction_col, (preprocessor, forest) in self.forests.items():
            df = forest.predict(preprocessor.apply(df), prediction_col)
            if prediction_col == "play_score":
                df = forest.with_tree_spread(df, "play_spread")
            df = df.drop(FEATURES)
        score = clip("play_score", 0.0, 1.0)
        output_columns = {
            "play_score": score,
            "play": F.when(score >= 0.5, "Yes").otherwise("No"),
            "play_low": clip(score - F.col("play_spread"), 0.0, 1.0),
            "play_high": clip(score + F.col("play_spread"), 0.0, 1.0),
            "predicted_rainfall": clip("predicted_rainfall", low=0.0),
        }
        return (
            df.select("given.*", *self.forests, "play_spread")
            .withColumns(output_columns)
            .drop("play_spread")
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the model into a new folder."""
        self.shared.save(spark, f"{folder}/preparation")
        save_tasks = []
        for prediction_col, (preprocessor, forest) in self.forests.items():
            save_tasks.append(
                partial(
                    preprocessor.save, spark, f"{folder}/{prediction_col}/preparation"
                )
            )
            save_tasks.append(
                partial(forest.save, spark, f"{folder}/{prediction_col}/predictor")
            )
        run_concurrently(spark, save_tasks)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> WeatherModel:
        """Load the latest model version from ``output_dir``."""
        folder = (
            f"{VersionedDirectory(spark, output_dir).latest('weather model')}/model"
        )
        forests = {
            target.estimate: (
                Preparation.load(
                    spark, f"{folder}/{target.estimate}/preparation", target.steps
                ),
                load_predictor(spark, f"{folder}/{target.estimate}/predictor"),
            )
            for target in TARGETS
        }
        return cls(
            Preparation.load(spark, f"{folder}/preparation", SHARED_STEPS), forests
        )


def _prepare_observations(
    observations: DataFrame, preprocessor: Preparation
) -> DataFrame:
    return preprocessor.apply(
        observations.select(
            F.struct("*").alias("given"),
            "read_at",
            *NUMERIC_COLUMNS,
            *OBSERVED_CATEGORIES,
        )
    )


def _fit_target(target: Target, training_rows: DataFrame) -> tuple[Preparation, Groves]:
    preprocessor = Preparation.fit(target.steps, training_rows)
    label = F.col("given")[target.column].cast("double").alias("label")
    labelled_df = preprocessor.apply(training_rows).select(
        F.col("given.reading_id").alias("id"), label, FEATURES
    )
    if target.oversampling:
        counts = dict(labelled_df.groupBy("label").count().collect())
        balanced_set = build_classification_set(
            labelled_df,
            {value: counts.get(value, 0) for value in (0, 1)},
            target.oversampling,
        )
        return preprocessor, target.forest.fit(replace(balanced_set, classes=0))
    return preprocessor, target.forest.fit(build_regression_set(labelled_df))


def _build_reports(
    scored_df: DataFrame, model: WeatherModel, targets: Sequence[Target]
) -> dict[str, DataFrame]:
    predictions = union_all(
        scored_df.filter("is_test").select(
            F.lit(target.estimate).alias("target"),
            F.col(target.column).cast("double").alias("actual"),
            F.col(target.estimate).alias("predicted"),
        )
        for target in targets
    )
    importances = union_all(
        named_importances(
            scored_df.sparkSession, preprocessor.states[-1], forest.importances()
        ).withColumn("target", F.lit(name))
        for name, (preprocessor, forest) in model.forests.items()
    )
    return {
        "errors": metrics.regression_metrics(predictions, ["target"]),
        "feature_importances": importances.select("target", "feature", "importance"),
    }


def train_weather(
    observations: DataFrame,
    output_dir: str | None = None,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Fit the forests on a training split of distinct observations, publish them with reports, and score all examples."""
    spark = observations.sparkSession
    has_valid_labels = (
        is_finite("temperature")
        & is_finite("rainfall")
        & F.col("play").isin(*PLAY_CLASSES)
    )
    examples = conform_to_schema(observations, TRAINING_SCHEMA).filter(has_valid_labels)
    examples = materialize(
        split(
            examples.withColumn("actual_play", recode("play", PLAY_CLASSES)),
            ["reading_id"],
        )
    )
    training_rows = examples.filter(~F.col("is_test"))
    shared_preprocessor = Preparation.fit(SHARED_STEPS, training_rows)
    prepared_df = materialize(_prepare_observations(training_rows, shared_preprocessor))
    fit_results = run_concurrently(
        spark, (partial(_fit_target, target, prepared_df) for target in targets)
    )
    model = WeatherModel(
        shared_preprocessor,
        {target.estimate: result for target, result in zip(targets, fit_results)},
    )
    scored_df = materialize(model.score(spread(examples)))
    with VersionedDirectory(
        spark, resolve_output_dir(spark, "weather", output_dir)
    ).publish() as folder:
        model.write(spark, f"{folder}/model")
        write_tables(f"{folder}/reports", _build_reports(scored_df, model, targets))
    return scored_df


def train_weather_from_csv(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Run ``train_weather`` on a CSV file, or a folder of CSV files, with a header row."""
    return train_weather(
        read_csv(spark, path, TRAINING_SCHEMA, layout).distinct(), output_dir
    )


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated site readings with their weather fields."""
    return read_deduplicated(
        spark,
        data_dir,
        "site_readings",
        "read_at",
        "temperature",
        "humidity",
        "weather.*",
    )


@job
def weather_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict outdoor play suitability (with bounds), temperature and rainfall, using one forest per target."""
    return train_weather(weather_observations(spark, data_dir), output_dir).select(
        "reading_id",
        "actual_play",
        "is_test",
        "play_score",
        "play",
        "play_low",
        "play_high",
        "predicted_temperature",
        "predicted_rainfall",
    )
