"""Model specifications, which declare a model's terms independently of any training data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from plumbline.functions.terms import Term, linear_term


class LeakageError(ValueError):
    """Raised when a model uses a field that is unavailable at prediction time."""


class CategoricalInteraction(NamedTuple):
    """An interaction that gives the numeric ``term`` a separate slope per dummy of ``field``."""

    field: str
    term: str


@dataclass(frozen=True)
class ModelSpec:
    """A named set of terms. A spec with no terms is the baseline, which predicts a constant.

    Attributes:
        name: The model name shown in reports.
        numeric: Numeric terms; a string is shorthand for a linear term on that field.
        categorical: Fields to encode as dummy variables.
        crosses: Interactions between a categorical and a numeric term. The model must declare both.
        rung: The model's complexity rank among the candidates; lower is simpler.
    """

    name: str
    numeric: tuple[Term, ...] = ()
    categorical: tuple[str, ...] = ()
    crosses: tuple[CategoricalInteraction, ...] = ()
    rung: int = 0

    def __post_init__(self) -> None:
        terms = tuple(
            linear_term(term) if isinstance(term, str) else term
            for term in self.numeric
        )
        object.__setattr__(self, "numeric", terms)
        object.__setattr__(self, "categorical", tuple(self.categorical))
        object.__setattr__(
            self,
            "crosses",
            tuple(CategoricalInteraction(*interaction) for interaction in self.crosses),
        )

        numeric_names = [term.name for term in terms]
        for names in (numeric_names, self.categorical):
            if len(set(names)) < len(names):
                raise ValueError(f"Model {self.name} has two terms of the same name.")
        for interaction in self.crosses:
            if (
                interaction.field not in self.categorical
                or interaction.term not in numeric_names
            ):
                raise ValueError(
                    f"Model {self.name} crosses terms it does not declare: {interaction}."
                )

    @property
    def term_names(self) -> tuple[str, ...]:
        """The names of the declared terms, numeric terms first."""
        return (*(term.name for term in self.numeric), *self.categorical)

    @property
    def fields(self) -> tuple[str, ...]:
        """The raw columns that the terms are derived from."""
        source_fields = [field for term in self.numeric for field in term.fields]
        return tuple(dict.fromkeys([*source_fields, *self.categorical]))

    @property
    def is_baseline(self) -> bool:
        """Whether the model has no terms."""
        return not self.numeric and not self.categorical

    def plus(self, other: ModelSpec) -> ModelSpec:
        """Return this spec merged with ``other``, using the name of ``other``."""
        return merge_specs(other.name, [self, other])

    def without(self, term_name: str) -> ModelSpec:
        """Return a copy without the named term or its interactions.

        Other terms derived from the same field are kept.
        """
        return replace(
            self,
            numeric=[term for term in self.numeric if term.name != term_name],
            categorical=[field for field in self.categorical if field != term_name],
            crosses=[
                interaction
                for interaction in self.crosses
                if term_name not in interaction
            ],
        )

    def single_terms(self) -> list[ModelSpec]:
        """Return a single-term spec for each declared term, named after that term."""
        return [
            *(ModelSpec(term.name, numeric=[term]) for term in self.numeric),
            *(ModelSpec(field, categorical=[field]) for field in self.categorical),
        ]

    def refuse(self, unavailable_fields: Iterable[str]) -> None:
        """Raise :class:`LeakageError` if any term uses one of ``unavailable_fields``."""
        leaked_fields = [field for field in unavailable_fields if field in self.fields]
        if leaked_fields:
            raise LeakageError(
                f"Model {self.name} reads {', '.join(leaked_fields)}, not known at prediction time."
            )


BASELINE = ModelSpec("M0")


def merge_specs(name: str, specs: Iterable[ModelSpec]) -> ModelSpec:
    """Merge ``specs`` into one spec, deduplicating their terms."""
    specs = list(specs)
    return ModelSpec(
        name,
        numeric=tuple(dict.fromkeys(term for spec in specs for term in spec.numeric)),
        categorical=tuple(
            dict.fromkeys(field for spec in specs for field in spec.categorical)
        ),
        crosses=tuple(
            dict.fromkeys(interaction for spec in specs for interaction in spec.crosses)
        ),
    )
