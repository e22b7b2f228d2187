"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoledger.operators.frames import derive_columns, project
from acoledger.operators.sizing import materialize_and_check_broadcast


class SaltSpec(NamedTuple):
    """Salting settings: split each key's fact rows into ``ways`` buckets by hashing ``columns``."""

    columns: str = "*"
    ways: int = 8


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: str = "true",
) -> DataFrame:
    """Join on null-safe equality of ``keys`` plus the extra condition ``also``.

    Supports inner, left, semi and anti joins. In a shuffle join, each side gets its own exchange
    and no downstream step relies on the output partitioning. Adaptive query execution needs
    this plan shape to split skewed partitions.
    """
    condition = " AND ".join(f"lhs.{key} <=> rhs.{key}" for key in keys)
    joined_df = left.alias("lhs").join(
        right.alias("rhs"), F.expr(f"{condition} AND ({also})"), how
    )
    if how in ("left_semi", "left_anti"):
        return joined_df
    right_columns = (f"rhs.{column}" for column in right.columns if column not in keys)
    return joined_df.selectExpr("lhs.*", *right_columns)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt: SaltSpec = SaltSpec(),
) -> DataFrame:
    """Null-safe join a fact table to a much smaller lookup table with one row per key.

    The lookup grows with the data, so it is materialized once and its size is measured. If it
    fits, it is broadcast to avoid shuffling the facts. Otherwise the facts are salted and each
    lookup row is replicated per salt value. The salt is a hash, so task retries are deterministic.
    """
    lookup, fits_broadcast = materialize_and_check_broadcast(lookup)
    return _broadcast_or_shuffle_join(facts, lookup, keys, how, fits_broadcast, salt)


def _broadcast_or_shuffle_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    fits_broadcast: bool,
    salt: SaltSpec,
) -> DataFrame:
    if fits_broadcast:
        return join_null_safe(facts, F.broadcast(lookup), keys, how)
    salted_facts = derive_columns(
        facts, _salt=f"pmod(hash({salt.columns}), {salt.ways})"
    )
    replicated_lookup = derive_columns(
        lookup, _salt=f"explode(sequence(0, {salt.ways - 1}))"
    )
    # Force a sort-merge join; otherwise Spark might still broadcast based on file size.
    return join_null_safe(
        salted_facts, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_sparse_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: SaltSpec = SaltSpec(),
    **defaults: str,
) -> DataFrame:
    """Add the columns named in ``defaults`` from a lookup that covers every key in ``facts``.

    ``defaults`` maps each column to an expression over the keys for its most common value. Only
    lookup rows that override a default are joined, on a 128-bit hash instead of wide keys, so
    much larger lookups can still be broadcast. The keys must have the same types on both sides.
    """
    # xxhash64 ignores nulls, so include a null indicator for each key.
    hash_inputs = ", ".join(f"{key}, {key} IS NULL" for key in keys)
    hash_exprs = {
        f"_digest_{seed}": f"xxhash64({seed}, {hash_inputs})" for seed in range(2)
    }
    matches_defaults = " AND ".join(
        f"{name} <=> ({default})" for name, default in defaults.items()
    )
    override_aliases = {f"_stated_{name}": name for name in defaults}
    overrides = project(
        lookup.filter(f"NOT ({matches_defaults})"), **hash_exprs, **override_aliases
    )
    lookup, fits_broadcast = materialize_and_check_broadcast(overrides)
    flagged_lookup = derive_columns(lookup, _is_stated="true")
    joined_df = _broadcast_or_shuffle_join(
        derive_columns(facts, **hash_exprs),
        flagged_lookup,
        list(hash_exprs),
        "left",
        fits_broadcast,
        salt,
    )
    value_exprs = {
        name: f"if(_is_stated, _stated_{name}, {default})"
        for name, default in defaults.items()
    }
    return project(joined_df, *facts.columns, **value_exprs)
