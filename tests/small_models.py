"""Recipes with reduced tree counts, so that the tests can train all of them in minutes."""

from dataclasses import replace

from tallyforge.learning.learners import Boosted, Forest, Learner
from tallyforge.learning.recipe import Recipe

TREE_COUNTS = {Forest: 15, Boosted: 30}


def with_few_trees(learner: Learner) -> Learner:
    """Return the learner with a reduced tree count, or unchanged if it is not a tree ensemble."""
    return (
        replace(learner, trees=TREE_COUNTS[type(learner)])
        if type(learner) in TREE_COUNTS
        else learner
    )


def small(recipe: Recipe) -> Recipe:
    """Return a copy of the recipe with reduced tree counts for its ensemble candidates."""
    return replace(recipe, candidates=tuple(map(with_few_trees, recipe.candidates)))
