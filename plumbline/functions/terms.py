"""Numeric model terms: linear terms, squares, interactions and indicators."""

from __future__ import annotations

from dataclasses import dataclass, replace

from plumbline.functions import sql


@dataclass(frozen=True)
class Term:
    """A product of numeric fields and an optional 0/1 indicator for one category level.

    Terms are declarative, so a saved model can recompute them from raw records. The value is
    missing (null) if the product or any factor is null or non-finite, even if another factor is 0.
    """

    name: str
    factors: tuple[str, ...]
    flag_field: str | None = None
    flag_level: str | None = None

    @property
    def fields(self) -> tuple[str, ...]:
        """The term's input columns."""
        return (
            self.factors
            if self.flag_field is None
            else (*self.factors, self.flag_field)
        )

    @property
    def product(self) -> str:
        """The term as a SQL double expression. Missing values may be null, NaN or infinite."""
        operands = [sql.double(factor) for factor in self.factors]
        if self.flag_field is not None:
            condition = f"{sql.level(self.flag_field)} = {sql.text(self.flag_level)}"
            operands.append(f"CAST({condition} AS DOUBLE)")
        return f"({' * '.join(operands)})" if operands else "1D"

    def filled(self, fill_expr: str = "NULL") -> str:
        """Return the term as a SQL double, replacing missing values with ``fill_expr``."""
        return sql.finite_or(self.product, fill_expr)

    def over(self, factor: str) -> Term:
        """Return a copy of the term with one occurrence of ``factor`` removed."""
        index = self.factors.index(factor)
        return replace(self, factors=self.factors[:index] + self.factors[index + 1 :])


def linear_term(field: str) -> Term:
    """Create a term for an untransformed numeric field."""
    return Term(field, (field,))


def square(field: str) -> Term:
    """Create the quadratic term ``<field>_sq`` to model curvature."""
    return Term(f"{field}_sq", (field, field))


def interaction(name: str, first: str, second: str) -> Term:
    """Create the product of two numeric fields, so each field's slope can depend on the other."""
    return Term(name, (first, second))


def indicator_flag(name: str, field: str, level: str) -> Term:
    """Create an indicator that is 1 where ``field`` equals ``level`` and 0 otherwise."""
    return Term(name, (), field, level)


def level_interaction(name: str, field: str, level: str, numeric_field: str) -> Term:
    """Create a level-specific slope: ``numeric_field`` where ``field`` equals ``level``, else 0."""
    return Term(name, (numeric_field,), field, level)
