"""Platform-specific settings: the suspect segment, risk rules and synthetic data distributions."""

import datetime as dt
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from importlib import resources
from operator import and_
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit

Condition = Mapping[str, Sequence]


def matches(condition: Condition) -> Column:
    """Return whether each named column holds one of its listed values. The result is never null."""
    predicates = (
        isnotnull(name) & col(name).isin(list(condition[name])) for name in condition
    )
    return reduce(and_, predicates, lit(True))


@dataclass(frozen=True)
class Pocket:
    """A named subset of payments, defined by dimension labels and time buckets."""

    label: str
    where: Condition


@dataclass(frozen=True)
class Build:
    """A client build, identified by device type and OS version."""

    device_type: str
    os_version: str


@dataclass(frozen=True)
class RiskFactor:
    """A risk multiplier for payments that match a condition."""

    factor: float
    where: Condition


@dataclass(frozen=True)
class RiskRules:
    """Failure risk: ``base`` times the first matching factor of each list, capped at ``cap``."""

    base: float
    cap: float
    factors: Mapping[str, Sequence[RiskFactor]]


@dataclass(frozen=True)
class Traffic:
    """The distribution of synthetic payments by date and hour of day."""

    first_day: dt.date
    days: int
    peak: float
    hour_weights: Sequence[float]


@dataclass(frozen=True)
class ReasonBoost:
    """Additional weights, keyed by reason text, for failures that match a condition."""

    where: Condition
    add: Mapping[str, float]


@dataclass(frozen=True)
class Profile:
    """All sections of a profile file."""

    pocket: Pocket
    old_build: Build
    risk: RiskRules
    traffic: Traffic
    amount_ranges: Mapping[str, Sequence[float]]
    reason_boosts: Sequence[ReasonBoost]
    code_lists: Mapping[str, Sequence]


def load_profile(path: str | None = None) -> Profile:
    """Load the packaged profile, overriding whole sections from the TOML file at ``path``."""
    default_file = resources.files("payrel").joinpath("profile.toml")
    sections = tomllib.loads(default_file.read_text(encoding="utf-8"))
    if path is not None:
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown := overrides.keys() - sections.keys():
            raise ValueError(f"unknown profile sections: {', '.join(sorted(unknown))}")
        sections |= overrides
    risk = sections["risk"]
    factors = {
        name: [RiskFactor(**rule) for rule in rules]
        for name, rules in risk["factors"].items()
    }
    return Profile(
        pocket=Pocket(**sections["pocket"]),
        old_build=Build(**sections["old_build"]),
        risk=RiskRules(risk["base"], risk["cap"], factors),
        traffic=Traffic(**sections["traffic"]),
        amount_ranges=sections["amount_ranges"],
        reason_boosts=[ReasonBoost(**boost) for boost in sections["reason_boosts"]],
        code_lists=sections["code_lists"],
    )


DEFAULT = load_profile()
