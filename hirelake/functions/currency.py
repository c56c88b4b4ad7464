"""Salary conversion to US dollars.

One conversion, parameterised by a rule; the four rules in use are named
presets. Arithmetic stays in decimals and multiplies by exact reciprocals of
the som rates, so no binary rounding enters before the final cast.

Under the reporting-view rules (``VIEWS_AVERAGE`` and ``VIEWS_RANGE``) an
unknown currency passes through unchanged, so 90,000 roubles are reported as
90,000 dollars. That is how the reports have always been computed, and the
presets keep it; ``ANALYSIS`` is the stricter rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange rates: som per dollar in the reporting views and in the analysis,
# and dollars per euro.
SOM_PER_USD_VIEWS = 12500
SOM_PER_USD_ANALYSIS = 12800
USD_PER_EUR = Decimal("1.08")


@dataclass(frozen=True)
class UsdRule:
    """How each currency is turned into dollars.

    ``eur_factor`` of None makes euros NULL; ``others_pass`` keeps any other
    (or NULL) currency's amount unchanged instead of NULL; ``round_to``
    rounds half to even.
    """

    som_per_usd: int
    eur_factor: Decimal | None
    others_pass: bool
    round_to: int | None = None


# U1: reporting views, averages and the full vacancy view.
VIEWS_AVERAGE = UsdRule(SOM_PER_USD_VIEWS, USD_PER_EUR, others_pass=True)
# U2: reporting views, floor and ceiling; euros are not converted.
VIEWS_RANGE = UsdRule(SOM_PER_USD_VIEWS, Decimal(1), others_pass=True)
# U3: per-company and per-location views; only som and dollars count.
VIEWS_STRICT = UsdRule(SOM_PER_USD_VIEWS, None, others_pass=False)
# U4: the analysis; som at its own rate, euros converted, rounded to cents.
ANALYSIS = UsdRule(SOM_PER_USD_ANALYSIS, USD_PER_EUR, others_pass=False, round_to=2)

PRESETS = {"U1": VIEWS_AVERAGE, "U2": VIEWS_RANGE, "U3": VIEWS_STRICT, "U4": ANALYSIS}


def _reciprocal(rate: int) -> Decimal:
    # Both rates are 2^a * 5^b, so the reciprocal is an exact decimal.
    return Decimal(1) / Decimal(rate)


def to_usd(amount: Column | str, currency: Column | str, rule: UsdRule) -> Column:
    """Amount in dollars under ``rule``; a NULL amount is always NULL.

    Currency codes compare exactly, so 'uzs' is an unknown currency.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    cur = F.col(currency) if isinstance(currency, str) else currency
    som = a * F.lit(_reciprocal(rule.som_per_usd))
    eur = a * F.lit(rule.eur_factor) if rule.eur_factor is not None else F.lit(None)
    expr = (
        F.when(cur == "UZS", som)
        .when(cur == "USD", a)
        .when(cur == "EUR", eur)
    )
    if rule.others_pass:
        expr = expr.otherwise(a)
    if rule.round_to is not None:
        expr = F.bround(expr, rule.round_to)
    return expr


def usd_sql(amount: str, currency: str, rule: UsdRule) -> str:
    """``to_usd`` as SQL text, for rules without rounding."""
    euros = f"{amount} * {rule.eur_factor}" if rule.eur_factor is not None else "NULL"
    others = f" ELSE {amount}" if rule.others_pass else ""
    return (
        f"CASE {currency} WHEN 'UZS' THEN {amount} * {_reciprocal(rule.som_per_usd):f} "
        f"WHEN 'USD' THEN {amount} WHEN 'EUR' THEN {euros}{others} END"
    )


def to_usd_double(amount: Column | str, currency: Column | str, rule: UsdRule) -> Column:
    """``to_usd`` as a double, for averages and view columns."""
    return to_usd(amount, currency, rule).cast("double")


def to_usd_cents(amount: Column | str, currency: Column | str, rule: UsdRule = ANALYSIS) -> Column:
    """``to_usd`` as decimal(18,2), for stored dollar amounts."""
    return to_usd(amount, currency, rule).cast("decimal(18,2)")
