"""Final preprocessing steps that assemble columns or text into a learner's ``features`` vector.

Each of these steps stores its feature ``names`` in its state. One-hot features of high-cardinality columns come last
in the vector, and their names stay in the category levels table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    OneHotEncoder,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.columns import recode
from tallyforge.learning.levels import CategoryLevels
from tallyforge.learning.preparation import State, Step
from tallyforge.operators.dictionary import unseen_code
from tallyforge.operators.terms import fit_vocabulary, with_terms
from tallyforge.sources.tables import create_small_dataframe, spread
from tallyforge.workspace import materialize

FEATURES = "features"


@dataclass(frozen=True)
class OrdinalEncode(Step):
    """Encode each category as its index in sorted order.

    Unseen values are encoded as ``stand_in`` if it occurred in training; otherwise the ``unseen_code`` policy applies.
    """

    columns: tuple[str, ...]
    unseen: str = "zero"
    stand_in: str | None = None

    def fit(self, df: DataFrame) -> State:
        levels = CategoryLevels.fit(df, self.columns)
        default_codes = {
            name: unseen_code(self.unseen, levels.sizes[name]) for name in self.columns
        }
        unseen_codes = {
            name: levels.code_of(name, self.stand_in, code)
            for name, code in default_codes.items()
        }
        return {**levels.as_state(), "unseen": unseen_codes}

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        return CategoryLevels.of(state).with_codes(
            df, {name: (name, state["unseen"][name]) for name in self.columns}
        )


@dataclass(frozen=True)
class Assemble(Step):
    """Assemble numeric and categorical columns into a feature vector. ``numbers`` must have no missing values.

    ``one_hot`` columns become sparse one-hot vectors, with all zeros for null and unseen values. Each ``unordered``
    column becomes a single feature that trees treat as nominal, with code 0 for null and unseen values. With
    ``shared_levels``, all of these columns share one encoding.
    """

    numbers: tuple[str, ...] = ()
    one_hot: tuple[str, ...] = ()
    unordered: tuple[str, ...] = ()
    shared_levels: bool = False

    def fit(self, df: DataFrame) -> State:
        levels = CategoryLevels.fit(
            df, self.one_hot + self.unordered, self.shared_levels
        )
        one_hot_names = [
            f"{name}_{value}"
            for name in self.one_hot
            for value in levels.inline.get(name, ())
        ]
        names = [*self.numbers, *self.unordered, *one_hot_names]
        high_cardinality = [name for name in self.one_hot if name not in levels.inline]
        offsets = dict(
            zip(
                high_cardinality,
                accumulate(map(levels.sizes.get, high_cardinality), initial=len(names)),
            )
        )
        cardinalities = [
            (i, levels.sizes[name] + 1)
            for i, name in enumerate(self.unordered, len(self.numbers))
        ]
        return {
            **levels.as_state(),
            "names": names,
            "first_entries": offsets,
            "unordered": cardinalities,
        }

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        levels = CategoryLevels.of(state)
        sorted_cols = sorted(self.one_hot, key=lambda name: name not in levels.inline)
        one_hot_cols = [name for name in sorted_cols if levels.sizes[name]]
        nominal_specs = {f"_subset_{name}": (name, -1) for name in self.unordered}
        one_hot_specs = {
            f"_place_{name}": (name, levels.sizes[name]) for name in one_hot_cols
        }
        indicator_cols = [f"_indicators_{name}" for name in one_hot_cols]
        df = levels.with_codes(df, nominal_specs | one_hot_specs).select(
            *(f"`{name}`" for name in df.columns),
            *(
                _with_nominal_metadata(F.col(alias) + 1, alias, levels.sizes[name] + 1)
                for alias, (name, _) in nominal_specs.items()
            ),
            *(
                _with_nominal_metadata(F.col(alias), alias, unseen + 1)
                for alias, (_, unseen) in one_hot_specs.items()
            ),
        )
        if one_hot_cols:
            # The last code is reserved for unseen values, so dropLast encodes them as all zeros.
            encoder = OneHotEncoder(
                inputCols=list(one_hot_specs), outputCols=indicator_cols, dropLast=True
            )
            df = encoder.fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=[*self.numbers, *nominal_specs, *indicator_cols],
            outputCol=FEATURES,
        )
        return assembler.transform(df).drop(
            *nominal_specs, *one_hot_specs, *indicator_cols
        )


def _with_nominal_metadata(code: Column, name: str, cardinality: int) -> Column:
    return code.alias(name, metadata=nominal_metadata(max(cardinality, 2)))


def nominal_metadata(cardinality: int) -> dict:
    """Build the metadata that gives MLlib a categorical column's cardinality without scanning the data."""
    return {"ml_attr": {"type": "nominal", "num_vals": cardinality}}


@dataclass(frozen=True)
class TfIdf(Step):
    """Compute L2-normalized TF-IDF over the ``size`` most frequent terms, including bigrams if ``pairs`` is set.

    The ``numbers`` columns are appended after the term weights and must have no missing values.
    """

    column: str
    size: int = 5_000
    stop_words: frozenset[str] = frozenset()
    pairs: bool = True
    numbers: tuple[str, ...] = ()

    def fit(self, df: DataFrame) -> State:
        terms_df = materialize(
            self._with_terms(spread(df.select(self.column))).select("terms")
        )
        idf = dict(fit_vocabulary(terms_df, self.size).collect())
        if not idf:
            raise ValueError(f"The training rows have no words in {self.column}")
        return {"names": [*idf, *self.numbers], "idf": list(idf.values())}

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        vocabulary = state["names"][: len(state["idf"])]
        stages = [
            CountVectorizerModel.from_vocabulary(
                vocabulary, inputCol="terms", outputCol="_counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(state["idf"]),
                inputCol="_counts",
                outputCol="_weights",
            ),
            Normalizer(
                inputCol="_weights", outputCol="_unit" if self.numbers else FEATURES
            ),
        ]
        if self.numbers:
            stages.append(
                VectorAssembler(inputCols=["_unit", *self.numbers], outputCol=FEATURES)
            )
        df = self._with_terms(df)
        for stage in stages:
            df = stage.transform(df)
        return df.drop("terms", "_counts", "_weights", "_unit")

    def _with_terms(self, df: DataFrame) -> DataFrame:
        return with_terms(df, self.column, self.stop_words, self.pairs)


def named_importances(
    spark: SparkSession, state: State, importances: np.ndarray | None
) -> DataFrame:
    """Return one row per vector index (``entry``) with its ``feature`` name and ``importance``."""
    schema = "entry long, feature string, importance double"
    if importances is None:
        return create_small_dataframe(spark, [], schema)
    inline_df = create_small_dataframe(
        spark,
        zip(range(len(importances)), state["names"], map(float, importances)),
        schema,
    )
    if not state.get("first_entries"):
        return inline_df
    index = recode("column_name", state["first_entries"]) + F.col("code")
    names_df = state["table"].select(
        index.alias("entry"), F.concat_ws("_", "column_name", "value").alias("feature")
    )
    nonzero = np.flatnonzero(importances)
    importances_df = spark.createDataFrame(
        pa.table({"entry": nonzero, "importance": importances[nonzero]})
    )
    return inline_df.unionByName(
        names_df.dropna()
        .join(importances_df, "entry", "left")
        .fillna(0.0, "importance")
    )


def sparse_entries(features_col: str) -> Column:
    """Convert an MLlib vector to an array of its nonzero entries, as ``term`` (index) and ``weight`` structs."""
    vector = F.unwrap_udt(features_col)

    def to_entry(value: Column, index: Column) -> Column:
        return F.struct(
            F.coalesce(F.get(vector["indices"], index), index).alias("term"),
            value.alias("weight"),
        )

    return F.filter(
        F.transform(vector["values"], to_entry), lambda entry: entry["weight"] != 0
    )


def with_sparse_features(
    df: DataFrame, entries_col: str, num_features: int
) -> DataFrame:
    """Replace a ``sparse_entries`` column with a ``features`` column of sparse MLlib vectors."""
    values = (
        F.lit(0).cast("byte"),
        F.lit(num_features),
        F.col(entries_col)["term"],
        F.col(entries_col)["weight"],
    )
    fields = (
        value.alias(name) for value, name in zip(values, VectorUDT.sqlType().names)
    )
    struct_df = df.withColumn(FEATURES, F.struct(*fields)).drop(entries_col)
    # Spark cannot cast a struct to a vector, but it reads Arrow batches with the same layout as vectors.
    return struct_df.mapInArrow(
        lambda batches: batches,
        struct_df.drop(FEATURES).schema.add(FEATURES, VectorUDT()),
    )
