"""Test that every recipe trains on the input tables, selects its best candidate and predicts the same after reload."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tallyforge import catalog
from tallyforge.learning.recipe import Model
from tallyforge.learning.tasks import Classification
from tallyforge.learning.training import train
from tallyforge.sources.store import VersionedDirectory
from tallyforge.sources.tables import to_struct_type
from tests.small_models import small
from tests.support import auc, get_selected_param_values, run_concurrently, get_data_dir

RECIPES = catalog.get_recipes()
ORDER_LINE_RECIPES = ("basket_value", "retail_sales")


@dataclass
class RecipeResult:
    scored: pd.DataFrame
    result: pd.DataFrame
    rescored: pd.DataFrame
    folder: str

    @property
    def held_out(self):
        return self.scored[self.scored.is_test]

    def report(self, name):
        return pd.read_parquet(f"{self.folder}/reports/{name}")


def train_and_reload(spark, name, root):
    recipe = small(RECIPES[name])
    source_df = recipe.source(
        spark, get_data_dir("sf0.001" if name in ORDER_LINE_RECIPES else "sf0.01")
    )
    scored_df = train(recipe, source_df, root).scored()
    input_df = scored_df.selectExpr(
        *to_struct_type(recipe.inputs).names, "predicted AS earlier"
    )
    rescored_df = (
        Model.load(spark, recipe, root).score(input_df).select("earlier", "predicted")
    )
    output_dfs = (scored_df, scored_df.selectExpr(*recipe.result), rescored_df)
    return RecipeResult(
        *(df.toPandas() for df in output_dfs), VersionedDirectory(spark, root).latest()
    )


@pytest.fixture(scope="module")
def trainings(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("models")
    names = get_selected_param_values(request)
    yield from run_concurrently(
        {
            name: partial(train_and_reload, spark, name, f"{root}/{name}")
            for name in names
        }
    )


@pytest.fixture
def outcome(name, trainings):
    return trainings[name].result()


@pytest.mark.parametrize("name", RECIPES)
def test_holds_out_20_percent(name, outcome):
    scored = outcome.scored
    groups = scored.is_test.groupby(
        scored.actual
        if getattr(RECIPES[name].task, "stratify", False)
        else scored.model
    )
    assert ((groups.sum() - 0.2 * groups.size()).abs() <= 1).all()


@pytest.mark.parametrize("name", RECIPES)
def test_selects_best_candidate(name, outcome):
    recipe, test_pdf = RECIPES[name], outcome.held_out

    def score_candidate(candidate):
        predicted = test_pdf.verdicts.str[candidate]
        if not isinstance(recipe.task, Classification):
            return -((test_pdf.actual - predicted) ** 2).mean()
        if recipe.task.select_by == "accuracy":
            return (test_pdf.actual == predicted).mean()
        weights = (
            {1: 1} if recipe.task.binary else test_pdf.actual.value_counts().to_dict()
        )
        masks = [
            (weight, test_pdf.actual == label, predicted == label)
            for label, weight in weights.items()
        ]
        return sum(
            weight * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
            for weight, y_true, y_pred in masks
        )

    candidate_names = [candidate.name for candidate in recipe.candidates]
    assert set(outcome.scored.model) == {
        recipe.keep or max(candidate_names, key=score_candidate)
    }
    assert sorted(outcome.report("leaderboard").model) == sorted(candidate_names)


@pytest.mark.parametrize("name", RECIPES)
def test_predictions_match_after_reload(name, outcome):
    assert len(outcome.rescored) == len(outcome.scored)
    pd.testing.assert_series_equal(
        outcome.rescored.predicted, outcome.rescored.earlier, check_names=False
    )


def bucketize(values, bin_edges, labels, right=False):
    return pd.cut(
        values, [-np.inf, *bin_edges, np.inf], right=right, labels=labels
    ).astype(str)


RISK_LEVELS = ["Low", "Medium", "High"]


@pytest.mark.parametrize("name", ["churn"])
def test_churn_reports(name, outcome):
    test_pdf = outcome.held_out
    assert outcome.report("roc_auc").auc.item() == pytest.approx(
        auc(test_pdf.actual, test_pdf.probability)
    )
    assert outcome.report("confusion_matrix").rows.sum() == len(test_pdf)
    class_counts = outcome.report("class_counts")
    assert class_counts.before_oversampling.sum() == len(outcome.scored) - len(test_pdf)
    assert set(class_counts.after_oversampling) == {
        class_counts.before_oversampling.max()
    }
    assert "contract_month-to-month" in set(
        outcome.report("feature_importances").feature
    )
    assert len(outcome.report("top_feature_correlations")) == 90


LABELLED_ROWS_SQL = {
    "ad_clicks": "SELECT count(*) FILTER (event_type = 'click') FROM events GROUP BY user_id, ts::DATE",
    "ad_sales_count": """
        SELECT sales FROM (
            SELECT count(*) FILTER (event_type = 'purchase') AS sales FROM events GROUP BY user_id, ts::DATE
        ) QUALIFY count(*) OVER (PARTITION BY sales) > 1""",
    "customer_category": "SELECT var_1 IS NOT DISTINCT FROM 'Cat_6' FROM (SELECT DISTINCT * FROM bank_customers)",
    "churn_boosted": """
        SELECT churn = 'Yes' FROM (SELECT DISTINCT * EXCLUDE (billing) FROM subscribers)
        WHERE COLUMNS(*) IS NOT NULL AND isfinite(monthly_charges) AND churn IN ('Yes', 'No')""",
    "credit_risk": """
        SELECT defaulted FROM (SELECT DISTINCT * FROM bank_customers)
        WHERE credit IS NOT NULL AND defaulted IN (0, 1)""",
    "employee_attrition": """
        SELECT upper(status) <> 'ACTIVE' FROM employees
        WHERE COLUMNS('_date|department_name|job_title|store_name|gender|status') IS NOT NULL""",
    "home_price": "SELECT price FROM (SELECT DISTINCT home.* FROM bank_customers) WHERE isfinite(COLUMNS(*)::DOUBLE)",
    "loan_approval": """
        SELECT contains(application.loan_status, 'Rejected') FROM (SELECT DISTINCT * FROM bank_customers)
        WHERE regexp_full_match(application.loan_status, '[\\s\\pZ]*(Rejected|Approved)[\\s\\pZ]*')""",
    "salary": """
        SELECT first(salary ORDER BY from_date DESC, salary DESC) FROM staff_history JOIN employees USING (emp_no)
        WHERE kind = 'salary' AND salary IS NOT NULL GROUP BY emp_no""",
    "stock_price": """
        SELECT sum(sum(if(event_type = 'purchase', value, 0))) OVER (ORDER BY date_trunc('hour', ts))
        FROM events GROUP BY date_trunc('hour', ts)""",
}
