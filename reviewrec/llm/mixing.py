"""Mix sources to target weights by sampling whole documents, using only DataFrame functions.

A source's target implies a fractional number of copies of each of its documents. Independent
Bernoulli sampling would miss the target. Pivotal sampling instead pairs two fractional copies and
reallocates words between them, randomly and without bias, until one rounds to 0 or 1. The other is
carried into the next pair. Each block of documents leaves one residual fraction, and residuals are
tree-reduced, so no task processes more than one block of any source. See Deville and Tillé,
"Unequal Probability Sampling Without Replacement Through a Splitting Method" (1998).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reviewrec.functions.expressions import quoted
from reviewrec.llm.documents import WORD_PATTERN, doc_id, text_or_empty
from reviewrec.operators.numbering import with_row_numbers
from reviewrec.runtime import (
    prepare_lookup,
    materialize,
    measure,
    checkpoint_to_parquet,
)

MAX_COPIES = 3
FAN_IN = 128


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _sampling_unit_key() -> Column:
    """Return a hash key that identifies a document and makes its random draws deterministic."""
    return xxhash64(doc_id(), text_or_empty()).alias("unit")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_df = right_df.withColumnsRenamed({key: f"other_{key}" for key in keys})
    join_conditions = [col(key).eqNullSafe(col(f"other_{key}")) for key in keys]
    return left_df.join(right_df, join_conditions, how).drop(
        *[f"other_{key}" for key in keys]
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin in code point order, nulls last."""
    sources = docs.select(_source()).distinct()
    ranked = with_row_numbers(sources, [], [asc_nulls_last("source")], "position")
    weights = array(*[lit(float(weight)) for weight in cycle])
    weight_index = ((col("position") - 1) % len(cycle)).cast("int")
    return ranked.select("source", weights[weight_index].alias("weight"))


def _allocate_word_budget(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Allocate ``budget`` words by weight, redistributing any excess over a source's capacity."""
    capacity = col("source_size") * float(max_copies)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= capacity
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return least(col("weight") * words_per_weight, capacity)
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _pivotal_sampling_step(state: Column, rival: Column) -> Column:
    """Reallocate words between the residual unit in ``state`` and the next unit, ``rival``.

    A randomly chosen recipient takes their combined words, up to its capacity. If it reaches
    capacity, it is selected for a copy and the donor becomes the residual with the remaining words.
    Otherwise the recipient becomes the residual and the donor is dropped.
    """
    residual = state["open"]
    total_words = residual["words"] + rival["words"]
    max_words = least(total_words, residual["room"])
    min_words = total_words - least(total_words, rival["room"])

    def transfer_words(recipient: Column, donor: Column) -> Column:
        selected_state = struct(
            donor.withField("words", total_words - recipient["room"]).alias("open"),
            array_append(state["won"], recipient["unit"]).alias("won"),
        )
        partial_state = state.withField(
            "open", recipient.withField("words", total_words)
        )
        return when(total_words >= recipient["room"], selected_state).otherwise(
            partial_state
        )

    residual_is_recipient = (
        rival["draw"] * (max_words - min_words) < residual["words"] - min_words
    )
    return when(residual_is_recipient, transfer_words(residual, rival)).otherwise(
        transfer_words(rival, residual)
    )


def _sample_within_blocks(fractions: DataFrame, seed: int, level: int) -> DataFrame:
    """Reduce each block to its selected units (``won``) and one residual fraction."""
    draw = shiftrightunsigned(xxhash64("unit", lit(seed), lit(level)), 11) / 2.0**53
    member = struct("room", "unit", "words", draw.alias("draw"))
    # Process long documents first so that the residual tends to belong to a short one.
    members = sort_array(collect_list(member), asc=False).alias("members")
    empty_selection = array().cast("array<bigint>")
    initial_state = struct(
        col("members")[0].alias("open"), empty_selection.alias("won")
    )
    final_state = aggregate(
        F.slice("members", 2, size("members")), initial_state, _pivotal_sampling_step
    )
    return (
        fractions.groupBy("source", "block")
        .agg(members)
        .select("source", "block", inline(array(final_state)))
        .select("source", "block", "open.unit", "open.room", "open.words", "won")
    )


def _sample_fractional_copies(
    fractions: DataFrame, max_blocks: int, fan_in: int, seed: int
) -> DataFrame:
    """Return (source, unit) for fractions that round up, given at most ``max_blocks`` per source."""
    selected_dfs = []
    for level in itertools.count():
        sampled_df = materialize(_sample_within_blocks(fractions, seed, level))
        selected_dfs.append(sampled_df.select("source", explode("won").alias("unit")))
        if fan_in**level >= max_blocks:
            break
        fractions = sampled_df.withColumn("block", expr(f"block div {fan_in}"))
    selected_dfs.append(sampled_df.filter("2 * words >= room").select("source", "unit"))
    return reduce(DataFrame.union, selected_dfs)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the number of copies of each document for a mix with the given (source, weight).

    The word budget is ``share`` times the word count of ``docs``, subject to ``max_copies`` per
    document. Each source's final residual is rounded to the nearest integer, so the source is
    within half a document of its target. The plan is deterministic given the rows and ``seed``.

    Returns (doc_id, source, unit, size, source_size, target, copies), with sizes in words. Null
    is treated as a regular source, and missing weights default to 0. Texts without words get no
    copies. Rows with the same id, text and source are rounded together and get the same copy count.

    Null texts are treated as empty, null ids are preserved, and duplicate rows each produce a
    result. Other columns are not read, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes, _ = checkpoint_to_parquet(
        docs.select(doc_id(), _source(), _sampling_unit_key(), word_count), "sizes"
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(count("*") / fan_in).alias("blocks")
    )
    weights = weights.groupBy(_source()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources, stats = measure(
        _null_safe_join(source_totals, weights, ["source"], "left").fillna(
            {"weight": 0.0}
        ),
        words=zeroifnull(F.sum("source_size")),
        blocks=zeroifnull(F.max("blocks")),
    )
    sources = sources.withColumn(
        "target", _allocate_word_budget(sources, share * stats["words"], max_copies)
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_rates = _null_safe_join(
        doc_sizes, prepare_lookup(sources), ["source"], "inner"
    ).withColumn("rate", rate)
    block = pmod(xxhash64("unit", lit(seed)), "blocks").alias("block")
    fractions = (
        doc_rates.filter("rate % 1 > 0")
        .groupBy("source", block, "unit")
        .agg(
            F.sum("size").cast("double").alias("room"),
            F.max(col("rate") % 1).alias("part"),
        )
        .withColumn("words", col("room") * col("part"))
    )
    extra_copies = _sample_fractional_copies(
        fractions, stats["blocks"], fan_in, seed
    ).withColumn("extra", lit(1))
    copies = (floor("rate") + zeroifnull("extra")).cast("int").alias("copies")
    return _null_safe_join(doc_rates, extra_copies, ["source", "unit"], "left").select(
        *doc_sizes.columns, "source_size", "target", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its `plan_mix` copy count, preserving its id and columns."""
    copy_counts = (
        plan.filter("copies > 0").select("source", "unit", "copies").distinct()
    )
    copy_counts = prepare_lookup(
        copy_counts.toDF("chosen_source", "chosen_unit", "copies")
    )
    keyed_docs = docs.select(
        _source(), _sampling_unit_key(), struct(*map(quoted, docs.columns)).alias("row")
    )
    join_condition = col("source").eqNullSafe(col("chosen_source")) & expr(
        "unit = chosen_unit"
    )
    copy_number = explode(sequence(lit(1), "copies"))
    return (
        keyed_docs.join(copy_counts, join_condition)
        .select("row", copy_number)
        .select("row.*")
    )
