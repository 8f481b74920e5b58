"""Match labels written by the method comparison tool and the relation types derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match labels, in the order the relation table lists their counts.
USE = "USE"
OVERLOADING = "OVERLOADING"
EXTENSION = "EXTENSION"
REFINEMENT = "REFINEMENT"
REFINED_EXTENSION = "REFINED_EXTENSION"
MATCH_LABELS = (USE, OVERLOADING, EXTENSION, REFINEMENT, REFINED_EXTENSION)

# The text the comparison tool writes when two methods do not match.
NO_MATCH = "NULL"

# Relation types of a class pair, in the order they are tested.
PARAMETRIC = "parametric"
SUBTYPING = "subtyping"
OVERLOADING_TYPE = "overloading"
NO_RELATION = "none"
TYPED_RELATIONS = (PARAMETRIC, SUBTYPING, OVERLOADING_TYPE)
RELATION_TYPES = (PARAMETRIC, SUBTYPING, OVERLOADING_TYPE, NO_RELATION)

DEFAULT_THRESHOLD = 0.8

# Count column of each match label in the relation table.
COUNT_COLUMNS = {
    USE: "n_use",
    OVERLOADING: "n_overloading",
    EXTENSION: "n_extension",
    REFINEMENT: "n_refinement",
    REFINED_EXTENSION: "n_refined_extension",
}


def is_match(result: Column | str = "result") -> Column:
    """True for a row that carries a label: not SQL null and not the text NULL (exact)."""
    c = F.col(result) if isinstance(result, str) else result
    return c.isNotNull() & (c != F.lit(NO_MATCH))


def label_counts(result: Column | str = "result") -> list[Column]:
    """Zero-filled count of each match label, as aggregate expressions named n_*."""
    c = F.col(result) if isinstance(result, str) else result
    return [F.count_if(c == F.lit(label)).alias(COUNT_COLUMNS[label]) for label in MATCH_LABELS]


def total_matches() -> Column:
    """Sum of the five label counts."""
    return sum((F.col(name) for name in COUNT_COLUMNS.values()), F.lit(0).cast("long"))


def shares(total: Column | None = None) -> list[Column]:
    """parametric, subtyping and overloading shares of the total; null when the total is 0."""
    t = total_matches() if total is None else total
    return [
        F.try_divide(F.col("n_use").cast("double"), t).alias(PARAMETRIC),
        F.try_divide(
            (F.col("n_extension") + F.col("n_refinement") + F.col("n_refined_extension")).cast("double"), t
        ).alias(SUBTYPING),
        F.try_divide(F.col("n_overloading").cast("double"), t).alias(OVERLOADING_TYPE),
    ]


def relation_type(
    parametric_threshold: float | Column = DEFAULT_THRESHOLD,
    subtyping_threshold: float | Column | None = None,
    overloading_threshold: float | Column | None = None,
) -> Column:
    """First of parametric, subtyping, overloading whose share reaches its threshold, else none.

    The overloading threshold defaults to the subtyping one, which defaults to the parametric one.
    A null share passes no test.
    """
    st = parametric_threshold if subtyping_threshold is None else subtyping_threshold
    ot = st if overloading_threshold is None else overloading_threshold
    return (
        F.when(F.col(PARAMETRIC) >= parametric_threshold, F.lit(PARAMETRIC))
        .when(F.col(SUBTYPING) >= st, F.lit(SUBTYPING))
        .when(F.col(OVERLOADING_TYPE) >= ot, F.lit(OVERLOADING_TYPE))
        .otherwise(F.lit(NO_RELATION))
    )


def is_typed(type_col: Column | str = "type") -> Column:
    """True for exactly parametric, subtyping or overloading."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return c.isin(*TYPED_RELATIONS) & c.isNotNull()


def is_not_none_type(type_col: Column | str = "type") -> Column:
    """True unless the type is exactly 'none'; a null type passes."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return ~c.eqNullSafe(F.lit(NO_RELATION))
