"""Column expressions shared by the jobs.  All of them stay inside Spark's code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ts_literal(value: str) -> Column:
    """A zone-less timestamp literal such as '2023-12-11 00:00:00'."""
    return F.lit(value).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (negative spans round down)."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(float(MICROS_PER_DAY))).cast("long")


def parse_text_time(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to a zone-less timestamp; null when it does not parse."""
    return text.try_cast("timestamp_ntz")


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity x price as an exact decimal, so sums do not depend on row order."""
    return quantity.cast("decimal(20,0)") * price.cast("decimal(18,6)")


def sum_money(amount: Column) -> Column:
    """Exact sum of ``line_amount`` values, returned as a double."""
    return F.sum(amount).cast("double")


def contains_literal(text: Column, needle: str) -> Column:
    """Case-sensitive substring test that treats every character literally; false on null."""
    return F.coalesce(F.instr(text, needle) > 0, F.lit(False))


def not_contains(text: Column, needle: str) -> Column:
    """Negation of ``contains_literal`` that keeps rows whose text is null."""
    return F.coalesce(F.instr(text, needle) == 0, F.lit(True))


def minmax_scaled(x: Column, lo: Column, hi: Column, new_lo: float, new_hi: float) -> Column:
    """Linear rescale of x from [lo, hi] to [new_lo, new_hi]; new_lo when the range is empty."""
    span = hi - lo
    return F.when(span == 0, F.lit(float(new_lo))).otherwise(
        F.lit(float(new_lo)) + F.lit(float(new_hi - new_lo)) * (x - lo) / span)


def wilson_lower_bound(up: Column, down: Column, z: float) -> Column:
    """Lower Wilson bound of the up-vote share; 0 without votes or without up-votes.

    With no up-votes the bound is exactly 0; it is set so rather than left to
    rounding noise of a few 1e-17 that would reorder tied reviews.
    """
    n = (up + down).cast("double")
    p = up / n
    z2 = z * z
    bound = (p + z2 / (2 * n) - z * F.sqrt((p * (1 - p) + z2 / (4 * n)) / n)) / (1 + z2 / n)
    return F.when((n == 0) | (up == 0), F.lit(0.0)).otherwise(bound)


def star_lower_bound(counts: list[Column], z: float) -> Column:
    """Lower credible bound of the mean of a star histogram (counts from the lowest level up).

    With K levels and N votes: w_k = (n_k + 1)/(N + K), mu = sum k w_k and the bound is
    mu - z sqrt((sum k^2 w_k - mu^2)/(N + K + 1)); 0 when there are no votes.
    """
    k = len(counts)
    total = counts[0].cast("double")
    for c in counts[1:]:
        total = total + c
    denom = total + k
    mu = F.lit(0.0)
    second = F.lit(0.0)
    for level, c in enumerate(counts, start=1):
        w = (c + 1) / denom
        mu = mu + level * w
        second = second + level * level * w
    bound = mu - z * F.sqrt((second - mu * mu) / (denom + 1))
    return F.when(total == 0, F.lit(0.0)).otherwise(bound)


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF as a column expression (rational approximation, ~1e-9).

    Piecewise rational approximation with a central region and two tails,
    from P. J. Acklam's published coefficients.
    """
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00]
    p_low = 0.02425

    def poly(coefs, x):
        out = F.lit(coefs[0])
        for co in coefs[1:]:
            out = out * x + co
        return out

    q_lo = F.sqrt(-2 * F.log(p))
    lower = poly(c, q_lo) / (poly(d, q_lo) * q_lo + 1)
    q_hi = F.sqrt(-2 * F.log(1 - p))
    upper = -poly(c, q_hi) / (poly(d, q_hi) * q_hi + 1)
    q = p - 0.5
    r = q * q
    central = poly(a, r) * q / (poly(b, r) * r + 1)
    return (F.when(p < p_low, lower)
             .when(p > 1 - p_low, upper)
             .otherwise(central))
