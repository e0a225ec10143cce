"""String predicates and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, regexp_replace, trim, when


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or empty. Whitespace does not count as blank."""
    return text.isNull() | (text == "")


def normalize_text(text: Column) -> Column:
    """Lowercase ``text``, trim surrounding spaces and collapse repeated spaces."""
    return lower(trim(regexp_replace(text, " {2,}", " ")))


def concat_reason_codes(conditions: dict[str, Column]) -> Column:
    """Return the codes of all true conditions, comma-separated in order, or ``''`` if none."""
    return concat_ws(
        ",", *[when(condition, code) for code, condition in conditions.items()]
    )
