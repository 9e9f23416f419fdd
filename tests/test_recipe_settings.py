"""Tests for each recipe's production settings and output columns, which the faster training tests override or skip."""

import pytest

from tallyforge import catalog
from tallyforge.learning.learners import Forest, NaiveBayes
from tallyforge.plans.buildings import weather

RECIPES = catalog.get_recipes()


def test_weather_random_forest_hyperparameters():
    assert [target.forest for target in weather.TARGETS] == [
        Forest(150, 12, 4),
        Forest(100, 10),
        Forest(100, 10),
    ]
