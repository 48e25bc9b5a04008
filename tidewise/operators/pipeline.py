"""The fitted preprocessing model: fills, extracts, dictionaries and feature packing.

Everything a raw row needs before the classifier is a stage of one
``PipelineModel`` (optionally ending in the classifier), which saves and loads as
a unit and scores raw rows that carry no target column:

1. ``SQLTransformer``: mean fills (null and NaN), constant fills, regex extracts;
   the fitted means are exact double literals in the statement.
2. ``CategoryIndexModel``: joins the frequency dictionaries of the categoricals.
3. ``SQLTransformer``: each input cast to double, failing on null or NaN.
4. ``VectorAssembler`` packing the inputs in model order.

The other stages are projections and run inside whole-stage code generation.
While the dictionaries are small enough for Spark to broadcast, applying the
model shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from ..spec import FeatureSpec
from .categories import fit_category_index
from .cleaning import fit_means

FILLED = "__filled"
INPUT = "__input"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _double(value: float) -> str:
    return f"CAST({_text(repr(float(value)))} AS DOUBLE)"


def filled_name(spec: FeatureSpec, name: str) -> str:
    """The column holding ``name`` after fills: filled columns get a suffix, others keep theirs."""
    fills = set(spec.mean_fills) | {c for c, _ in spec.constant_fills}
    return name + FILLED if name in fills else name


def derive_statement(spec: FeatureSpec, means: dict[str, float]) -> str:
    cols = ["*"]
    for c in spec.mean_fills:
        cols.append(
            f"coalesce(nanvl(CAST({_ident(c)} AS DOUBLE), CAST(NULL AS DOUBLE)), "
            f"{_double(means[c])}) AS {_ident(c + FILLED)}"
        )
    for c, value in spec.constant_fills:
        cols.append(f"coalesce({_ident(c)}, {_text(value)}) AS {_ident(c + FILLED)}")
    for out, source, pattern in spec.extracts:
        cols.append(f"regexp_extract({_ident(source)}, {_text(pattern)}, 1) AS {_ident(out)}")
    return "SELECT " + ", ".join(cols) + " FROM __THIS__"


def check_statement(spec: FeatureSpec) -> str:
    cols = ["*"]
    for f in spec.features:
        x = f"CAST({_ident(filled_name(spec, f))} AS DOUBLE)"
        message = _text(f"feature column {f!r} has a null or NaN value")
        cols.append(
            f"CASE WHEN {x} IS NULL OR isnan({x}) THEN raise_error({message}) "
            f"ELSE {x} END AS {_ident(f + INPUT)}"
        )
    return "SELECT " + ", ".join(cols) + " FROM __THIS__"


def weighted_inputs(spec: FeatureSpec, intercept: float, weights: Sequence[float]) -> SQLTransformer:
    """A last stage with given logistic weights: adds ``margin``, the log-odds of the target."""
    terms = [_double(intercept), *(f"{_double(w)} * {_ident(f + INPUT)}" for f, w in zip(spec.features, weights))]
    return SQLTransformer(statement=f"SELECT *, {' + '.join(terms)} AS margin FROM __THIS__")


def fit_preprocessing(df: DataFrame, spec: FeatureSpec, fit_rows: DataFrame | None = None) -> PipelineModel:
    """Fit fills and dictionaries on ``fit_rows`` (all of ``df`` by default)."""
    fit_rows = df if fit_rows is None else fit_rows
    means = fit_means(fit_rows, spec.mean_fills)
    derive = SQLTransformer(statement=derive_statement(spec, means))
    index = fit_category_index(derive.transform(fit_rows),
                               {filled_name(spec, c): spec.index_col(c) for c in spec.categoricals})
    check = SQLTransformer(statement=check_statement(spec))
    assemble = VectorAssembler(inputCols=[f + INPUT for f in spec.features],
                               outputCol="features", handleInvalid="error")
    return PipelineModel(stages=[derive, index, check, assemble])
