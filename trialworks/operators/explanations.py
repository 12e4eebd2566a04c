"""Explain logistic model alerts by attribute contributions relative to a historical baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialworks.functions.sql import array, literal, value_at_index, inline_rows
from trialworks.operators.saved_models import LinearModels

# Smaller contributions are treated as rounding error.
MIN_CONTRIBUTION = 1e-9

_REASON_TYPE = "struct<pull: double, attribute_no: int>"


def explain_alerts(
    models: LinearModels,
    history_df: DataFrame,
    records: DataFrame,
    key: str,
    n_reasons: int = 3,
) -> DataFrame:
    """Rank the top contributions for each model and complete record with a positive margin.

    An attribute's contribution is its margin term minus that term's mean over the complete
    historical records. The top reasons are selected during the scan, so only they are shuffled
    for deduplication.
    """
    terms = [
        term
        for terms_by_attribute in models.parts.values()
        for term in terms_by_attribute.values()
    ]
    means_expr = array(f"nvl(avg({term}), 0D)" for term in terms)
    mean_values, _ = (
        models.prepare(history_df).selectExpr(means_expr, "count(*)").first()
    )
    term_means = dict(zip(terms, mean_values, strict=True))
    attribute_names = sorted(models.schema.attributes)

    def build_reasons_expr(model_id: int) -> str:
        # Contributions are negated so an ascending sort puts the largest first, with ties by name.
        negated_contributions = array(
            f"({literal(term_means[term])} - {term}, {attribute_names.index(attribute)})"
            for attribute, term in models.parts[model_id].items()
        )
        return f"slice(sort_array(CAST({negated_contributions} AS array<{_REASON_TYPE}>)), 1, {n_reasons})"

    placeholder_row = {
        "model_id": "0L",
        "margin": "0D",
        "reasons": f"CAST(NULL AS array<{_REASON_TYPE}>)",
    }
    model_rows = [
        {
            "model_id": f"{model_id}L",
            "margin": margin,
            "reasons": build_reasons_expr(model_id),
        }
        for model_id, margin in models.margins.items()
    ]
    return (
        models.prepare(records)
        .selectExpr(key, inline_rows(model_rows or [placeholder_row]))
        .filter("margin > 0")
        .selectExpr("model_id", key, "margin", "posexplode(reasons) AS (at, reason)")
        .selectExpr(
            "model_id",
            key,
            "at + 1 AS reason_rank",
            f"{value_at_index(attribute_names, 'reason.attribute_no')} AS attribute",
            "-reason.pull AS contribution",
            "margin",
        )
        .filter(f"contribution > {MIN_CONTRIBUTION}D")
        .distinct()
    )
