"""Settings that can be configured per deployment without code changes."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import SparkSession

from answergauge.definitions import COUNTRIES, MODULES, REASON_TAGS

SETTING_PREFIX = "spark.answergauge."


@dataclass(frozen=True)
class AcceptedValues:
    """Categorical values accepted by delivery validation and data quality checks."""

    modules: tuple[str, ...] = MODULES
    countries: tuple[str, ...] = COUNTRIES
    reason_tags: tuple[str, ...] = REASON_TAGS

    @classmethod
    def of(cls, spark: SparkSession) -> "AcceptedValues":
        """The agreed labels and those that the session adds, as in ``spark.answergauge.more_countries=FR,AT``."""
        names = [field.name for field in fields(cls)]
        return cls().plus(
            **{
                name: spark.conf.get(f"{SETTING_PREFIX}more_{name}", "").split(",")
                for name in names
            }
        )

    def plus(self, **extra_values: Sequence[str]) -> "AcceptedValues":
        """Return a copy with extra values, trimmed and case-normalized, e.g. ``plus(countries=["fr"])``."""
        accepted = {}
        for name, values in extra_values.items():
            normalize_case = str.upper if name == "countries" else str.lower
            accepted[name] = (
                *getattr(self, name),
                *filter(None, (normalize_case(value.strip()) for value in values)),
            )
        return replace(self, **accepted)
