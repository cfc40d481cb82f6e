"""Potency on the negative log scale (pChEMBL): higher is more potent, and one unit is a tenfold change."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, percentile_approx, when

# Lower bounds of the top two potency bands, and labels for all three bands from most to least potent.
POTENT, ACTIVE = 7.0, 5.0
BAND_LABELS = ("Muy Alta", "Media", "Baja")

TENFOLD_LOG_DIFF = 1.0

# Residual at which a sample gets half weight in a fit, equivalent to a 10,000-fold error.
GROSS_ERROR = 4.0


def potency_band(pchembl: Column, labels: tuple[str, str, str] = BAND_LABELS) -> Column:
    """Return the potency band label for ``pchembl``, treating null as weak."""
    potent_label, active_label, weak_label = labels
    return (
        when(pchembl >= POTENT, potent_label)
        .when(pchembl >= ACTIVE, active_label)
        .otherwise(weak_label)
    )


def log_difference(pchembl: Column, other: Column) -> Column:
    """Return ``pchembl - other``, rounded to six decimals so floating-point error cannot affect threshold checks."""
    return F.round(pchembl - other, 6)


def median_potency(pchembl: Column) -> Column:
    """Aggregate finite values to their median, or ``ACTIVE`` if there are none. Used to initialize robust fits."""
    return coalesce(
        percentile_approx(when(pchembl < math.inf, pchembl), 0.5), lit(ACTIVE)
    )


def robust_weight(residual: Column) -> Column:
    """Return the least-squares weight for the Cauchy loss, which keeps outliers from dominating the fit."""
    return 1 / (1 + (residual / GROSS_ERROR) ** 2)
