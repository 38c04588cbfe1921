"""Column roles of a binary-outcome cohort.

No operator hard-codes a column name: each takes a ``CohortSpec`` that says
which columns are the subject id, the outcome, the categorical and numeric
features, how categories are spelled and coded, which level is the baseline of
an odds ratio and how wide the default bins of a numeric feature are.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CohortSpec:
    id_col: str
    outcome: str
    # Features in cohort column order; each is either categorical or numeric.
    features: tuple[str, ...]
    # String categories: canonical levels in code order (code = position).
    string_levels: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # Integer 0/1 categories, used with their own values as codes.
    flags: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    # Strings that mean "missing" in a category column.
    missing_tokens: tuple[str, ...] = ("Unknown",)
    # Baseline level for odds ratios; features not listed use their first sorted level.
    baselines: dict[str, str] = field(default_factory=dict)
    # Default bin widths of numeric features.
    widths: dict[str, float] = field(default_factory=dict)
    # Short names of outlier flags per numeric feature.
    outlier_flags: dict[str, str] = field(default_factory=dict)
    # Extra columns of the current cohort kept next to the features.
    site_col: str = "site_id"

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if f in self.string_levels or f in self.flags)

    def is_flag(self, feature: str) -> bool:
        return feature in self.flags

    def code_range(self, feature: str) -> tuple[int, int]:
        if feature in self.flags:
            return 0, 1
        return 0, len(self.string_levels[feature]) - 1

    def levels_of(self, feature: str) -> tuple[str, ...]:
        """Canonical levels as strings, in code order."""
        if feature in self.flags:
            return ("0", "1")
        return self.string_levels[feature]

    def sorted_levels(self, feature: str) -> tuple[str, ...]:
        """Levels sorted in their own type (flags numerically, strings by code point)."""
        if feature in self.flags:
            return ("0", "1")
        return tuple(sorted(self.string_levels[feature]))

    def multi_level(self) -> tuple[str, ...]:
        return tuple(f for f in self.categorical if len(self.levels_of(f)) > 2)

    def binary(self) -> tuple[str, ...]:
        return tuple(f for f in self.categorical if len(self.levels_of(f)) == 2)


# The stroke cohort: canonical spellings in code order, baselines and default widths.
STROKE = CohortSpec(
    id_col="patient_id",
    outcome="stroke",
    features=(
        "gender", "age", "hypertension", "heart_disease", "ever_married", "work_type",
        "Residence_type", "avg_glucose_level", "bmi", "smoking_status",
    ),
    string_levels={
        "gender": ("Male", "Female", "Other"),
        "ever_married": ("No", "Yes"),
        "work_type": ("children", "Never_worked", "Govt_job", "Private", "Self-employed"),
        "Residence_type": ("Rural", "Urban"),
        "smoking_status": ("never smoked", "formerly smoked", "smokes"),
    },
    flags=("hypertension", "heart_disease"),
    numeric=("age", "avg_glucose_level", "bmi"),
    missing_tokens=("Unknown",),
    baselines={"work_type": "Private", "smoking_status": "never smoked"},
    widths={"age": 10.0, "avg_glucose_level": 50.0, "bmi": 5.0},
    outlier_flags={"age": "age_outlier", "avg_glucose_level": "glucose_outlier", "bmi": "bmi_outlier"},
)
