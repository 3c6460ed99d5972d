"""Small helpers for naming, ordering and aggregating columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*col_names: str) -> Column:
    """Check that all the columns are non-null, using simple predicates that Spark can push down to the scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def ascending(*keys: ColumnOrName) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [column(key).asc_nulls_last() for key in keys]


def descending(*keys: ColumnOrName) -> list[Column]:
    """Return descending sort keys with nulls last."""
    return [column(key).desc_nulls_last() for key in keys]


def coalesce_zero(col: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return coalesce(col, lit(0))


def total(col: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(col))


def sort_key(*col_names: str) -> Column:
    """Build a struct that sorts by the given columns, ascending with nulls last.

    Taking its `min` selects a group's first row while still allowing map-side partial aggregation.
    The values are available as struct fields under their original column names.
    """
    fields = []
    for name in col_names:
        fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return struct(*fields)


def arg_max(key_col: str, value_col: str) -> Column:
    """Aggregate: return the `key_col` with the highest `value_col`. Ties go to the smallest key, nulls last."""
    ordering = struct(-F.col(value_col), sort_key(key_col).alias("holder"))
    return F.min(when(F.col(value_col).isNotNull(), ordering))["holder"][key_col]


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return Pearson's r over rows where both values are non-null, or null if either is constant."""
    # Merging partial sums can leave a constant column with nonzero variance, so compare min and max instead.
    paired_cols = [
        when(column(other).isNotNull(), column(col)) for col, other in ((x, y), (y, x))
    ]
    both_vary = reduce(and_, (F.min(col) < F.max(col) for col in paired_cols))
    return when(
        both_vary, try_divide(regr_sxy(x, y), sqrt(regr_sxx(x, y) * regr_syy(x, y)))
    )
