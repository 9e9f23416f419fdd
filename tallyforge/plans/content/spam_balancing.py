"""Balance spam and ham training emails by oversampling their TF-IDF vectors with SMOTE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.hashing import DEFAULT_SEED
from tallyforge.functions.text import strip
from tallyforge.operators.oversampling import interpolate_sparse, class_deficits
from tallyforge.operators.sparse_vectors import collect_sparse_vector
from tallyforge.plans.content.messages import email_tfidf, messages_of
from tallyforge.sources.store import publish_tables
from tallyforge.sources.tables import create_small_dataframe
from tallyforge.workspace import materialize, resolve_output_dir

LABELS = ("spam", "ham")
SMOTE_NEIGHBOURS = 5


@job
def spam_text_balancing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the minority class to match the majority class, and return the synthetic samples' term weights.

    Each sample is interpolated between a minority email and one of its five nearest same-class neighbours.
    Publishes the original and synthetic vectors as ``training_set`` (one row per nonzero weight), plus ``class_counts``.
    """
    root = resolve_output_dir(spark, "spam_text_balancing", output_dir)
    emails = messages_of(spark, data_dir, "email", "spam_label").withColumn(
        "spam_label", strip("spam_label")
    )
    vectors = (
        email_tfidf(spark, data_dir, f"{root}/vocabulary")
        .groupBy("message_id")
        .agg(collect_sparse_vector())
    )
    labelled_df = vectors.join(
        emails.filter(F.col("spam_label").isin(*LABELS)), "message_id"
    )
    original_df = materialize(labelled_df.toDF("id", "vector", "label"))

    class_sizes = dict.fromkeys(LABELS, 0) | dict(
        original_df.groupBy("label").count().collect()
    )
    minority_label = min(class_sizes, key=class_sizes.get)
    deficits = class_deficits(class_sizes, smallest=2)
    minority_df = original_df.filter(F.col("label") == minority_label)
    synthetic_df = interpolate_sparse(
        minority_df,
        class_sizes[minority_label],
        deficits.get(minority_label, 0),
        SMOTE_NEIGHBOURS,
        seed,
    )
    synthetic_df = materialize(synthetic_df.withColumn("label", F.lit(minority_label)))

    balanced_df = original_df.withColumnRenamed("id", "message_id").unionByName(
        synthetic_df, allowMissingColumns=True
    )
    counts = [
        (label, size, size + deficits.get(label, 0))
        for label, size in class_sizes.items()
    ]
    tables = {
        "training_set": balanced_df.select(
            "message_id", "synthetic_no", "label", F.inline("vector")
        ).filter("weight != 0"),
        "class_counts": create_small_dataframe(
            spark,
            counts,
            "label string, before_oversampling long, after_oversampling long",
        ),
    }
    publish_tables(spark, root, tables)
    return synthetic_df.select(
        "synthetic_no", "label", "source_id", "neighbour_id", "gap", F.inline("vector")
    )
