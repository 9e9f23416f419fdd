"""All pairs of strings within a few edits, by the segment-partition join, in DataFrame operations only.

A string cut into ``k + 1`` segments keeps one of them intact under ``k`` edits. The segments are indexed by the
string's length and their number, and every string probes that index with only those substrings at which the
segment of an equally long or slightly shorter string could lie (Li et al., "Pass-Join", 2011).

Strings made from one template share segments, so a bucket can be large. But any ``k + 1`` segments will do, so a
large bucket is cut again, this time into segments that hold equal parts of what varies in it, and so on while that
saves comparisons. The pairs of a bucket are never written out: the join itself drops those whose character tallies
are too far apart. A bucket that stays beyond a limit, as many slight edits of one string do, is split on the
tallies, exactly, because two strings within ``k`` edits have equal tallies once each loses up to ``k`` characters.
"""

from __future__ import annotations

import operator
import random
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.columns import constant_array
from tallyforge.llm.edit_distance import banded_edit_distance
from tallyforge.operators.joins import lookup_join
from tallyforge.sources.tables import union_all
from tallyforge.workspace import materialize_as_parquet

MAX_JOIN_EDITS = 5
# A bitmap of up to this many 64-bit words is broadcast. A larger one is joined by a shuffle.
MAX_BROADCAST_WORDS = 4_000_000
# A bucket of more lines than this is cut again, if that divides its comparisons by at least the factor.
RECUT_ABOVE, RECUT_SAVING = 100, 4
PROBE_SHAPE_TYPE = "struct<gap: int, segment: int, shift: int>"
HISTOGRAM_BINS = 16
# Fixed random weights that fold a tally into one number, small enough for the sum to fit 63 bits.
HISTOGRAM_WEIGHTS = tuple(random.Random(0).sample(range(1, 1 << 31), HISTOGRAM_BINS))


def edit_join(lines: DataFrame, max_edits: int, bucket_limit: int = 1_000) -> DataFrame:
    """Return ``shorter_id``, ``longer_id`` and ``distance``, once for each pair within ``max_edits``.

    ``lines`` is a stored table with a unique ``line_id`` and a ``line`` of more than ``max_edits`` characters.
    Collapse equal lines first, or each two of them make a pair. Of two equally long lines, the smaller id comes
    first. ``bucket_limit`` changes the plan only.
    """
    candidates = edit_candidates(lines, max_edits, bucket_limit)
    distance = banded_edit_distance(F.col("shorter"), F.col("longer"), max_edits)
    # A filter on the expression itself would be pushed below it and compute the distance a second time.
    measured = candidates.select(
        "shorter_id", "longer_id", F.explode(F.array(distance)).alias("distance")
    )
    return measured.filter(F.col("distance").isNotNull())


def edit_candidates(
    lines: DataFrame, max_edits: int, bucket_limit: int = 1_000
) -> DataFrame:
    """The pairs that ``edit_join`` verifies: ``shorter_id`` and ``longer_id``, with ``shorter`` and ``longer``."""
    if not 0 <= max_edits <= MAX_JOIN_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_JOIN_EDITS}")
    lines = lines.select("line_id", "line")
    members = materialize_as_parquet(_bucket_members(lines, max_edits))
    suspects = materialize_as_parquet(_filter_lines_by_ids(lines, members))
    settled = []
    is_large = F.col("size") > min(RECUT_ABOVE, bucket_limit)
    while not members.filter(is_large).isEmpty():
        settled.append(members.filter(~is_large))
        uncut, members = _split_buckets(members.filter(is_large), suspects, max_edits)
        settled.append(uncut)
    members = (
        union_all([*settled, members])
        .withColumn("crowded", F.col("size") > bucket_limit)
        .drop("size")
    )
    pairs = _candidate_pairs(
        members.join(_character_histograms(suspects), "line_id"), max_edits
    )
    pairs = pairs.join(suspects.toDF("shorter_id", "shorter"), "shorter_id")
    return pairs.join(suspects.toDF("longer_id", "longer"), "longer_id")


def _probe_shapes(max_edits: int) -> list[dict[str, int]]:
    """Where to look for each segment of a line that is ``gap`` characters shorter.

    Some intact segment has no more edits before it than segments, and likewise after it, which bounds its shift.
    """
    return [
        {"gap": gap, "segment": segment, "shift": shift}
        for gap in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(
            max(-segment, gap - max_edits + segment),
            min(segment, gap + max_edits - segment) + 1,
        )
    ]


def _segment_keys(
    lines: DataFrame, shapes: list[dict[str, int]], max_edits: int
) -> DataFrame:
    """One row for each line and shape, with a hash of the indexed length, the segment's number and its text."""
    sized = lines.withColumn("length", F.length("line").cast("long"))
    shaped = sized.select("*", F.inline(constant_array(shapes, PROBE_SHAPE_TYPE)))
    length = F.col("length") - F.col("gap")
    segment = F.col("segment")
    start, end = (
        F.floor(part * length / (max_edits + 1)).cast("int")
        for part in (segment, segment + 1)
    )
    key = F.xxhash64(
        length, segment, F.substring("line", start + F.col("shift") + 1, end - start)
    )
    is_segment = (F.col("gap") == 0) & (F.col("shift") == 0)
    return shaped.select(
        key.alias("key"), "line_id", F.when(~is_segment, F.col("gap")).alias("gap")
    )


def _bucket_members(lines: DataFrame, max_edits: int) -> DataFrame:
    """The members of the buckets of equally long segments."""
    shapes = _probe_shapes(max_edits)
    segments = _segment_keys(
        lines,
        [shape for shape in shapes if shape["gap"] == shape["shift"] == 0],
        max_edits,
    )
    return _find_bucket_collisions(
        _segment_keys(lines, shapes, max_edits), _build_bucket_index(segments, "key")
    )


def _build_bucket_index(segments: DataFrame, *keys: str) -> DataFrame:
    """Each bucket's ``size`` and ``only_line``. Stored, so that adaptive execution can split a join on a hot key."""
    only_line = F.when(F.count("*") == 1, F.min("line_id"))
    return materialize_as_parquet(
        segments.groupBy(*keys).agg(
            only_line.alias("only_line"), F.count("*").alias("size")
        )
    )


def _find_bucket_collisions(probes: DataFrame, index: DataFrame) -> DataFrame:
    """The segments (``gap`` is null) and other probes of each bucket in which different lines meet."""
    hits = probes.join(index, "key").filter(
        ~F.col("only_line").eqNullSafe(F.col("line_id"))
    )
    # A line probes with its own segments too, so only the single line of a bucket has yet to be added.
    found = F.struct(
        F.col("only_line").alias("line_id"), F.lit(None).cast("int").alias("gap")
    )
    members = hits.select(
        "key", "size", F.inline(F.array(F.struct("line_id", "gap"), found))
    )
    return members.filter(F.col("line_id").isNotNull())


def _split_buckets(
    members: DataFrame, lines: DataFrame, max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """The members of the buckets that new segments would not thin out, and those of the parts of the other buckets."""
    texts = materialize_as_parquet(members.join(lines, "line_id"))
    is_segment = F.col("gap").isNull()
    cuts = materialize_as_parquet(
        _equal_entropy_cuts(texts.filter(is_segment), max_edits)
    )
    with_cuts = lookup_join(texts, cuts, ["key"], spread_by=["line_id"], how="inner")
    probes = materialize_as_parquet(_sub_bucket_keys(with_cuts, max_edits).distinct())
    index = _build_bucket_index(probes.filter(is_segment), "parent", "key")
    saves = RECUT_SAVING * F.sum(F.pow("size", 2)) <= F.pow(
        F.sum("size") / (max_edits + 1), 2
    )
    verdicts = materialize_as_parquet(index.groupBy("parent").agg(saves.alias("saves")))
    dense = verdicts.filter("NOT saves").select(F.col("parent").alias("key"))
    parts = lookup_join(
        index, verdicts.filter("saves"), ["parent"], spread_by=["key"], how="inner"
    )
    uncut = lookup_join(members, dense, ["key"], spread_by=["line_id"], how="inner")
    return uncut, materialize_as_parquet(
        _find_bucket_collisions(probes.drop("parent"), parts)
    )


def _equal_entropy_cuts(segments: DataFrame, max_edits: int) -> DataFrame:
    """For each bucket the ``cuts``, from 0 to its lines' length, that share out the entropy of its places evenly."""
    characters = segments.select(
        "key", "size", F.posexplode(F.split("line", "")).alias("place", "character")
    )
    counts = characters.groupBy("key", "size", "place", "character").count()
    agreement = F.sum(F.pow(F.col("count") / F.col("size"), 2))
    places = counts.groupBy("key", "place").agg((-F.log(agreement)).alias("entropy"))
    # A window holds one row for each place of a line, however many lines the bucket has.
    bucket = Window.partitionBy("key")
    midway = F.sum("entropy").over(bucket.orderBy("place")) - F.col("entropy") / 2
    placed = places.select(
        "key",
        F.try_divide(midway * (max_edits + 1), F.sum("entropy").over(bucket)).alias(
            "part"
        ),
    )
    inner = (F.count_if(F.col("part") < segment) for segment in range(1, max_edits + 1))
    return placed.groupBy("key").agg(
        F.array(F.lit(0), *inner, F.count("*")).cast("array<int>").alias("cuts")
    )


def _sub_bucket_keys(members: DataFrame, max_edits: int) -> DataFrame:
    """Like ``_keys``, but along the ``cuts`` of each member's bucket, whose key becomes the ``parent``."""
    gap = F.coalesce("gap", F.lit(0))
    shapes = F.filter(
        constant_array(_probe_shapes(max_edits), PROBE_SHAPE_TYPE),
        lambda shape: shape["gap"] == gap,
    )
    segment = F.col("shape.segment")
    shift = F.col("shape.shift")
    start, end = (
        F.least(F.get("cuts", part), F.length("line") - gap)
        for part in (segment, segment + 1)
    )
    return members.withColumn("shape", F.explode(shapes)).select(
        F.col("key").alias("parent"),
        F.xxhash64(
            "key", segment, F.substring("line", start + shift + 1, end - start)
        ).alias("key"),
        "line_id",
        F.when(F.col("gap").isNotNull() | (shift != 0), gap).alias("gap"),
    )


def _filter_lines_by_ids(lines: DataFrame, members: DataFrame) -> DataFrame:
    """The lines of some ids. Those are packed into a bitmap, which stays small because ids come in runs."""
    word = F.shiftright("line_id", 6).alias("word")
    bit = F.pmod("line_id", F.lit(64)).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = members.groupBy(word).agg(F.bit_or(flag).alias("bits"))
    if bitmap.count() <= MAX_BROADCAST_WORDS:
        bitmap = F.broadcast(bitmap)
    return (
        lines.select("*", word)
        .join(bitmap, "word")
        .filter(F.getbit("bits", bit) == 1)
        .select(*lines.columns)
    )


def _character_histograms(lines: DataFrame) -> DataFrame:
    """How many characters of each line fall into each of a few classes of code points."""
    characters = lines.select(
        "line_id", F.explode(F.split("line", "")).alias("character")
    )
    classes = characters.select(
        "line_id", (F.ascii("character") % HISTOGRAM_BINS).alias("class")
    )
    counts = (F.count_if(F.col("class") == number) for number in range(HISTOGRAM_BINS))
    return classes.groupBy("line_id").agg(F.array(*counts).alias("tally"))


def _candidate_pairs(members: DataFrame, max_edits: int) -> DataFrame:
    members = members.dropDuplicates(["line_id", "key", "gap"])
    gap = F.coalesce("gap", F.lit(0))
    # The longer line loses max_edits characters, and the shorter one as many less the gap.
    indexed = members.filter(F.col("gap").isNull()).select(
        "key",
        _histogram_cells(range(max_edits + 1)).alias("cell"),
        F.col("line_id").alias("shorter_id"),
        F.col("tally").alias("shorter"),
    )
    probing = members.select(
        "key",
        _histogram_cells(range(max_edits, max_edits + 1)).alias("cell"),
        F.col("line_id").alias("longer_id"),
        F.col("tally").alias("longer"),
        gap.alias("gap"),
    )
    apart = reduce(
        operator.add,
        (
            F.abs(F.col("shorter")[at] - F.col("longer")[at])
            for at in range(HISTOGRAM_BINS)
        ),
    )
    in_order = (F.col("gap") > 0) | (F.col("shorter_id") < F.col("longer_id"))
    # An insertion moves the tallies apart by one and a substitution by two.
    close = indexed.join(probing, ["key", "cell"]).filter(
        in_order & (apart <= 2 * max_edits - F.col("gap"))
    )
    return close.select("shorter_id", "longer_id").distinct()


def _histogram_cells(losses: range) -> Column:
    """In a crowded bucket, each folded tally that a line has after losing so many characters. Elsewhere one cell."""
    folded = reduce(
        operator.add,
        (F.col("tally")[at] * weight for at, weight in enumerate(HISTOGRAM_WEIGHTS)),
    )
    lost = [
        sum(choice)
        for count in losses
        for choice in combinations_with_replacement(HISTOGRAM_WEIGHTS, count)
    ]
    cells = F.zip_with(
        F.array_repeat(folded, len(lost)),
        constant_array(lost, "long"),
        lambda had, gone: had - gone,
    )
    return F.explode(
        F.when(F.col("crowded"), cells).otherwise(constant_array([0], "long"))
    )
