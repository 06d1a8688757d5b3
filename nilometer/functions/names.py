"""Governorate name cleaning for the batch datasets."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from nilometer.reference_data import NAME_ALIASES


def normalize_governorate(city: Column | str, dataset: str,
                          aliases: dict[str, str | None] | None = None) -> Column:
    """Trim U+0020 spaces, upper-case, then apply the dataset's alias list.

    Other characters (tabs, Arabic letters) are left as they are. Names not in
    the alias list pass through; an alias mapped to ``None`` yields NULL, which
    later drops the row. The trimmed, upper-cased name is computed once and the
    lookup is a single ``CASE`` so the expression stays inside generated code.
    """
    table = NAME_ALIASES[dataset] if aliases is None else aliases
    col = F.col(city) if isinstance(city, str) else city
    clean = F.upper(F.trim(col))
    if not table:
        return clean
    expr = None
    for raw, target in table.items():
        value = F.lit(target) if target is not None else F.lit(None).cast("string")
        expr = (F.when(clean == raw, value) if expr is None
                else expr.when(clean == raw, value))
    return expr.otherwise(clean)
