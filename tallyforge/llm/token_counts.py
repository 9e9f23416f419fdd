"""Count the tokens in each document without materializing them.

Each document is reduced to its pre-token frequencies. The piece count of each distinct pre-token is computed once
per job, joined to those frequencies and summed. The join is split to handle skew: the most common pre-tokens, which
include all the hot keys, use a map-side join against a bounded broadcast table, and the long tail uses a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.hashing import DEFAULT_SEED, uniform
from tallyforge.llm.pretokens import load_counter
from tallyforge.llm.scanning import text_blocks
from tallyforge.sources.tables import spread
from tallyforge.workspace import materialize_as_parquet

MAX_COMMON_PRETOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    max_common_pretokens: int = 500_000,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching the tokenizer library's counts.

    No BOS or EOS tokens are added, and special token strings follow the library's default handling.
    Up to ``max_common_pretokens`` common pre-tokens are selected from about ``sample_size`` random documents; both
    settings affect only the query plan, not the result.

    Null text is treated as empty, and text is never truncated. Duplicate rows and rows with a null id are
    counted like any other. Empty input returns an empty result.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    tokenizer_bc = broadcast(
        (Path(tokenizer_file).name, Path(tokenizer_file).read_bytes())
    )
    load_counter(*tokenizer_bc.value)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = docs.select("doc_id", n_bytes.alias("n_bytes"), "text")
    sampled = docs.filter(
        uniform("common pre-tokens", DEFAULT_SEED, "doc_id") * docs.count()
        < sample_size
    )
    common_bc = broadcast(
        _build_common_pretoken_table(
            spread(sampled), tokenizer_bc, max_common_pretokens
        )
    )

    doc_counts = _pretoken_frequencies(spread(docs), tokenizer_bc, common_bc)
    doc_counts = materialize_as_parquet(
        doc_counts.withColumn("row", F.monotonically_increasing_id())
    )
    rare = doc_counts.select("row", F.inline("rare"))
    # Materialize first so that AQE can split a skewed join if the sample missed a hot pre-token.
    piece_counts = materialize_as_parquet(
        _with_piece_counts(rare.select("pretoken").distinct(), tokenizer_bc)
    )
    rare_totals = (
        rare.join(piece_counts, "pretoken")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rest"))
    )
    n_tokens = F.col("settled") + F.coalesce("rest", F.lit(0))
    return (
        doc_counts.drop("rare")
        .join(rare_totals, "row", "left")
        .select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))
    )


def _build_common_pretoken_table(
    docs: DataFrame, tokenizer_bc: Broadcast, limit: int
) -> pa.Table:
    pretokens = _pretoken_frequencies(docs, tokenizer_bc).select(
        F.explode("rare.pretoken").alias("pretoken")
    )
    counts = (
        pretokens.filter(F.octet_length("pretoken") <= MAX_COMMON_PRETOKEN_BYTES)
        .groupBy("pretoken")
        .count()
    )
    most_common = (
        counts.orderBy(F.desc("count"), F.length("pretoken"), "pretoken")
        .limit(limit)
        .select("pretoken")
    )
    return _with_piece_counts(
        most_common.repartition(docs.sparkSession.sparkContext.defaultParallelism),
        tokenizer_bc,
    ).toArrow()


def _pretoken_frequencies(
    docs: DataFrame, tokenizer_bc: Broadcast, common_bc: Broadcast | None = None
) -> DataFrame:
    """Return each row's token count from common pre-tokens (``settled``) and the frequencies of the rest (``rare``)."""
    count_fields = StructType.fromDDL(
        "settled long, rare array<struct<pretoken: string, frequency: int>>"
    )
    schema = StructType([docs.schema["doc_id"], docs.schema["n_bytes"], *count_fields])

    def count_pretokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(*tokenizer_bc.value)
        piece_counts = (
            dict(zip(*common_bc.value.to_pydict().values())) if common_bc else {}
        )
        for block, texts in text_blocks(batches):
            totals = []
            offsets = [0]
            pretokens = []
            frequencies = []
            for text in texts:
                counts, n_tokens = counter.frequencies(text)
                for pretoken, frequency in counts.items():
                    if (n_pieces := piece_counts.get(pretoken)) is None:
                        pretokens.append(pretoken)
                        frequencies.append(frequency)
                    else:
                        n_tokens += frequency * n_pieces
                totals.append(n_tokens)
                offsets.append(len(pretokens))
            fields = [
                pa.array(pretokens, pa.string()),
                pa.array(frequencies, pa.int32()),
            ]
            rare = pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, ["pretoken", "frequency"])
            )
            yield pa.record_batch(
                [block["doc_id"], block["n_bytes"], pa.array(totals, pa.int64()), rare],
                schema.names,
            )

    return docs.mapInArrow(count_pretokens, schema)


def _with_piece_counts(pretokens: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(*tokenizer_bc.value)
        for batch in batches:
            piece_counts = map(counter.pieces, batch["pretoken"].to_pylist())
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    return pretokens.mapInArrow(count_pieces, "pretoken string, pieces long")
