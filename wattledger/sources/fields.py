"""Mappings from string fields to typed columns, shared by JSON records and legacy rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when


@dataclass(frozen=True)
class Field:
    """Specification of a typed output column.

    Attributes:
        name: The output column name.
        sources: Source string fields in priority order; the first non-null parsed value is used.
        parse: Parses a string, returning null if it is invalid. If omitted, the string is left unchanged.
        required: Whether a null value makes the row invalid.
    """

    name: str
    sources: tuple[str, ...]
    parse: Callable[[Column], Column] | None = None
    required: bool = False

    def column(self) -> Column:
        """Return the column expression that parses this field from its sources."""
        source_columns = [col(source) for source in self.sources]
        return coalesce(
            *(map(self.parse, source_columns) if self.parse else source_columns)
        ).alias(self.name)


def first_validation_error(fields: Sequence[Field]) -> Column:
    """Return ``invalid_NAME`` for the first required column that is null after parsing, or null if there is none."""
    required_names = (field.name for field in fields if field.required)
    return coalesce(
        *(when(col(name).isNull(), f"invalid_{name}") for name in required_names)
    )
