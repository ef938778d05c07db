"""Two-sample tests on summary statistics of experiment arms. Undefined results are null.

``a`` and ``b`` are the names of struct columns produced by :func:`arm_summary`.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


def arm_summary(value: str, where: str) -> Column:
    """Aggregate unit count, conversions (positive values), mean and sum of squared deviations."""
    arm_value = f"if({where}, {value}, NULL)"
    return F.expr(f"""struct(count({arm_value}) AS units,
                   count_if({arm_value} > 0) AS converted,
                   avg({arm_value}) AS mean,
                   var_pop({arm_value}) * count({arm_value}) AS squares)""")


def chi_square(a: str, b: str) -> Column:
    """Compute Pearson's chi-square statistic for conversions, without continuity correction."""
    units = f"double({a}.units + {b}.units)"
    converted = f"double({a}.converted + {b}.converted)"
    determinant = (
        f"double({a}.converted) * {b}.units - double({b}.converted) * {a}.units"
    )
    margins = f"{converted} * ({units} - {converted}) * {a}.units * {b}.units"
    return F.expr(f"try_divide({units} * power({determinant}, 2), {margins})")


def chi_square_p_value(statistic: str) -> Column:
    """Compute the p-value at one degree of freedom: twice the normal tail at ``sqrt(statistic)``.

    Spark has no error function. The power series converges quickly near zero and Laplace's
    continued fraction elsewhere; both reach double precision with the number of terms used here.
    """
    z = f"sqrt({statistic})"
    density = f"sqrt(2 / pi()) * exp(-{statistic} / 2)"
    series = f"aggregate(sequence(50, 1), 1D, (rest, n) -> 1 + rest * {statistic} / (2 * n + 1))"
    fraction = f"aggregate(sequence(100, 1), {z}, (rest, n) -> {z} + n / rest)"
    return F.expr(
        f"if({statistic} < 9, 1 - {density} * {z} * {series}, {density} / {fraction})"
    )


def required_sample_size(rate: str, lift: float, alpha: float, power: float) -> Column:
    """Return the units per arm a two-sided test needs to detect a relative conversion ``lift``."""
    z_alpha = NormalDist().inv_cdf(1 - alpha / 2)
    z_power = NormalDist().inv_cdf(power)
    baseline = F.col(rate)
    treatment = baseline * (1 + lift)
    pooled = baseline * (1 + lift / 2)
    null_std = F.sqrt(2 * pooled * (1 - pooled))
    alt_std = F.sqrt(baseline * (1 - baseline) + treatment * (1 - treatment))
    sqrt_n = F.try_divide(z_alpha * null_std + z_power * alt_std, treatment - baseline)
    return F.when(treatment <= 1, F.ceil(sqrt_n * sqrt_n))


def t_statistic(a: str, b: str) -> Column:
    """Compute Student's t-statistic with pooled variance for ``b.mean - a.mean``."""
    pooled = f"try_divide({a}.squares + {b}.squares, {a}.units + {b}.units - 2)"
    scale = f"try_divide(1, {a}.units) + try_divide(1, {b}.units)"
    return F.expr(f"try_divide({b}.mean - {a}.mean, sqrt({pooled} * ({scale})))")
