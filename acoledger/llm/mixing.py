"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Each document can be sampled up to ``max_copies`` times. Among all sampling distributions that
meet each source's target word count in expectation, the maximum-entropy one is an exponential
tilt: the odds of each copy are ``exp(tilt * size)``. The tilts, one per source, minimise the
convex dual

    sum(max_copies * log(1 + exp(tilt * size))) - tilt * target

whose gradient and diagonal Hessian are grouped sums, so each Newton step is one aggregation.
Starting from zero, the steps converge monotonically and need no line search. Sampling rates are
then rounded to integer copy counts by Pareto order sampling (Rosén, 1997), stopping as close to
the target as possible.

Only built-in functions are used, and no per-source or per-document data is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acoledger.llm.expressions import WORD_PATTERN, text_or_empty
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.joins import SaltSpec, join_lookup, join_null_safe
from acoledger.sources.scratch import materialize

_TOLERANCE = 1e-4
_STEPS_PER_PASS = 3
_MAX_PASSES = 40
# Priorities are bucketed into this many bands per unit, so only one band needs sorting.
_BANDS_PER_UNIT = 256
_DRAW_SALT = SaltSpec("draw")


def _document_stat_columns() -> list[Column]:
    """Return columns for the source, word count and a uniform draw hashed from the ID and text."""
    hash_bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12)
    return [
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
    ]


def compute_document_stats(documents: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source``, ``size`` in words and ``draw``."""
    return materialize(documents.select("doc_id", *_document_stat_columns()), "sizes")


def assign_cyclic_weights(
    stats_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sorted_df = stats_df.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    indexed_df = materialize(
        derive_columns(sorted_df, serial="monotonically_increasing_id()"), "sources"
    )
    indexed_df = derive_columns(indexed_df, part="shiftright(serial, 33)")
    partitions_df = aggregate(indexed_df, ["part"], n="count(*)", first="min(serial)")
    offsets_df = project(
        partitions_df, "part", shift="sum(n) OVER (ORDER BY part) - n - first"
    )
    cycle_index = (F.col("serial") + F.col("shift")) % len(weight_cycle)
    weight = F.lit([float(weight) for weight in weight_cycle])[cycle_index]
    return indexed_df.join(F.broadcast(offsets_df), "part").select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class Mix:
    """A solved mix. ``sources`` has ``source_size``, ``target``, ``tilt`` and ``cutoff`` columns.

    A null source is treated as its own source. Texts that are null or have no words have size zero
    and are never sampled, and long texts are never truncated. Rows with the same ID, text and
    source get the same number of copies. Other columns do not affect sampling, and empty input
    produces an empty mix.
    """

    sources: DataFrame
    max_copies: int

    def allot(self, stats_df: DataFrame) -> DataFrame:
        """Add the per-source parameters, sampling ``rate`` and integer ``copies`` to each row."""
        rates_df = _with_sampling_rate(
            join_lookup(stats_df, self.sources, ["source"], salt=_DRAW_SALT),
            self.max_copies,
        )
        return derive_columns(
            rates_df, copies="int(floor(rate)) + if(priority <= cutoff, 1, 0)"
        )

    def take(self, documents: DataFrame) -> DataFrame:
        """Return each row of ``documents`` once per allocated copy, preserving all columns."""
        allocated_df = self.allot(
            documents.select(*_document_stat_columns(), F.struct("*").alias("document"))
        )
        exploded_df = allocated_df.select(
            "document", F.explode(F.array_repeat(F.lit(0), "copies"))
        )
        return exploded_df.select("document.*")


def solve_mix(
    stats_df: DataFrame, weights_df: DataFrame, budget: float = 1.5, max_copies: int = 2
) -> Mix:
    """Allocate ``budget`` times the total word count across sources in proportion to ``weight``.

    Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed to the other sources by weight. Sources without a weight get nothing. A source's
    sampled word count differs from its target by at most half the size of the document at the
    rounding cutoff.
    """
    size_counts_df = materialize(
        aggregate(stats_df, ["source", "size"], n="count(*)"), "size-counts"
    )
    totals_df = aggregate(size_counts_df, ["source"], source_size="sum(n * size)")
    targets_df = _compute_capped_targets(
        join_null_safe(totals_df, weights_df, ["source"]), budget, max_copies
    )
    tilts_df = _solve_tilts(size_counts_df, targets_df, max_copies)
    cutoffs_df = _compute_cutoffs(
        _with_sampling_rate(
            join_lookup(stats_df, tilts_df, ["source"], salt=_DRAW_SALT), max_copies
        )
    )
    return Mix(
        materialize(join_null_safe(tilts_df, cutoffs_df, ["source"]), "mix"), max_copies
    )


def _deterministic_sum(expr: str) -> str:
    """Return SQL that sums doubles as decimals, so the result is independent of task order."""
    return f"double(sum(CAST({expr} AS decimal(38, 12))))"


def _compute_capped_targets(
    sources_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    caps_df = project(
        sources_df,
        "source",
        "source_size",
        weight="coalesce(weight, 0)",
        most=f"{max_copies} * source_size",
    )
    sources_df = materialize(caps_df, "source-sizes")
    level = 0.0
    while True:
        is_capped = f"weight * {level!r}D >= most"
        total_words, capped_words, uncapped_weight = sources_df.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped}, most, 0))",
            _deterministic_sum(f"if({is_capped}, 0, weight)"),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = f"least(weight * {level!r}D, most)"
            return project(sources_df, "source", "source_size", target=target)
        level = next_level


def _sampling_rate_expr(max_copies: int) -> str:
    """Return SQL for the expected copy count. A target at either bound implies an infinite tilt."""
    return f"""CASE WHEN size = 0 OR coalesce(target, 0) <= 0 THEN 0
                    WHEN target >= {max_copies} * source_size THEN {max_copies}
                    ELSE {max_copies} / (1 + exp(-tilt * size)) END"""


def _solve_tilts(
    size_counts_df: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Minimise the dual with Newton's method, using document counts by source and size."""
    fixed_cols = ["source", "source_size", "target"]
    state_df = derive_columns(targets_df, tilt="0D")
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            rates_df = derive_columns(
                join_null_safe(size_counts_df, state_df, ["source"]),
                rate=_sampling_rate_expr(max_copies),
            )
            moments_df = aggregate(
                rates_df,
                [*fixed_cols, "tilt"],
                expected=_deterministic_sum("rate * n * size"),
                curvature=_deterministic_sum(
                    f"rate * (1 - rate / {max_copies}) * n * size * size"
                ),
            )
            state_df = project(
                moments_df,
                *fixed_cols,
                gap="target - expected",
                tilt="tilt + coalesce(try_divide(gap, curvature), 0)",
            )
        state_df = materialize(state_df, "tilts")
        if state_df.filter(f"abs(gap) > {_TOLERANCE} * greatest(target, 1)").isEmpty():
            return state_df.drop("gap")
    raise ArithmeticError("the tilts did not converge")


def _with_sampling_rate(df: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate`` and its ``priority`` for rounding up (lowest first, null for integer rates)."""
    return derive_columns(
        df,
        rate=_sampling_rate_expr(max_copies),
        priority="ln(draw / (1 - draw)) - ln((rate % 1) / (1 - rate % 1))",
    )


def _compute_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Return the largest ``priority`` value that is rounded up for each source.

    Per-band totals identify the band where the target is reached, so only its rows are sorted.
    """
    banded_df = derive_columns(rates_df, band=f"floor(priority * {_BANDS_PER_UNIT})")
    band_totals_df = aggregate(
        banded_df,
        ["source", "target", "band"],
        words="sum(size)",
        certain="sum(floor(rate) * size)",
    )
    remaining_df = derive_columns(
        band_totals_df,
        room="""target - sum(certain) OVER (PARTITION BY source)
                + words - sum(words) OVER (PARTITION BY source ORDER BY band NULLS LAST)""",
    )
    cutoff_bands_df = aggregate(
        remaining_df.filter("band IS NOT NULL AND room > 0"),
        ["source"],
        band="max(band)",
        room="min(room)",
    )
    candidates_df = join_lookup(
        banded_df,
        materialize(cutoff_bands_df, "last-bands"),
        ["source", "band"],
        "inner",
        _DRAW_SALT,
    )
    ranked_df = derive_columns(
        aggregate(candidates_df, ["source", "room", "priority"], words="sum(size)"),
        fits="sum(words) OVER (PARTITION BY source ORDER BY priority) - words / 2 <= room",
    )
    return aggregate(
        ranked_df,
        ["source"],
        cutoff="coalesce(max(if(fits, priority, NULL)), min(priority) - 1e-12)",
    )
