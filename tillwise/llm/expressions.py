"""String and array column expressions shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text produces an empty array."""
    return matches(coalesce_empty(text), WORD_PATTERN)


def count_characters(text: Column, char_class: str) -> Column:
    """Count the characters of ``text`` that match the regex character class ``[char_class]``."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]++", ""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Inside a lambda, Spark would do so per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in log2(n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda v, i: F.when(i >= stride, combine(acc[i - stride], v)).otherwise(v),
        )

    return bind(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v) + 1).cast("int")), v, scan_step
        ),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. ``explode`` stops downstream filters from recomputing it."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_preserving_columns(
    df: DataFrame,
    added_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` and drop its ``added_cols``, preserving any columns of ``df`` with the same names."""
    temp_names = {
        name: unique_column_name(df, f"own_{name.lower()}")
        for name in df.columns
        if name.lower() in added_cols
    }
    return (
        transform(df.withColumnsRenamed(temp_names))
        .drop(*added_cols)
        .withColumnsRenamed({v: k for k, v in temp_names.items()})
    )
