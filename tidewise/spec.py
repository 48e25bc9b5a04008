"""Column layout of a modelling job.

Every operator takes column names as arguments; a :class:`FeatureSpec` keeps
the names one job needs in one place.  ``PASSENGER`` is the spec of the
passenger survival model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The twelve columns of a raw passenger record, in file order.
PASSENGER_COLUMNS = (
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age",
    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked",
)

# The eight model inputs, in the order they are packed into the feature vector.
PASSENGER_FEATURES = (
    "Pclass", "Sex_Index", "Age", "SibSp", "Parch", "Fare",
    "Embarked_Index", "Title_Index",
)

# Title: the first run of ASCII letters directly followed by a full stop.
TITLE_PATTERN = r"([A-Za-z]+)\."


@dataclass(frozen=True)
class FeatureSpec:
    """Names and rules of one feature pipeline.

    key: row key, kept through every stage.
    target: raw target column; ``label`` is its double cast.
    mean_fills: numeric columns whose null or NaN values get the column mean.
    constant_fills: column -> literal used for nulls.
    extracts: new column -> (source column, regex with one group).
    categoricals: string columns indexed by frequency.
    required_present: columns whose null rows are set aside before assembly.
    features: model inputs in vector order; categoricals appear as ``<col>_Index``.
    """

    key: str
    target: str | None
    mean_fills: tuple[str, ...] = ()
    constant_fills: tuple[tuple[str, str], ...] = ()
    extracts: tuple[tuple[str, str, str], ...] = ()
    categoricals: tuple[str, ...] = ()
    required_present: tuple[str, ...] = ()
    features: tuple[str, ...] = field(default_factory=tuple)

    def index_col(self, name: str) -> str:
        return f"{name}_Index"


PASSENGER = FeatureSpec(
    key="PassengerId",
    target="Survived",
    mean_fills=("Age", "Fare"),
    constant_fills=(("Embarked", "S"),),
    extracts=(("Title", "Name", TITLE_PATTERN),),
    categoricals=("Sex", "Embarked", "Title"),
    required_present=("Pclass", "SibSp", "Parch"),
    features=PASSENGER_FEATURES,
)
