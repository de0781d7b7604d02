"""Loan instalments and schedules agree with exact rational arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest

from conftest import table_dir
from lakeledger.plans import reports
from lakeledger.plans.layers import Layers


def cents(x: Fraction) -> Decimal:
    """Round half-to-even to cents (``round`` on a Fraction is half-to-even)."""
    return Decimal(round(x * 100)) / 100


def instalment(p: Fraction, r: Fraction, n: int) -> Decimal:
    if r == 0:
        return cents(p / n)
    g = (1 + r) ** n
    return cents(p * r * g / (g - 1))


def expected_terms(loans):
    out = {}
    for c in loans:
        p, r, n = Fraction(c["montant"]), Fraction(c["taux_interet"]) / 1200, c["duree_mois"]
        out[c["credit_id"]] = (instalment(p, r, n), c["date_debut"] + dt.timedelta(days=30 * n))
    return out


def expected_schedule(loans):
    rows = {}
    for c in loans:
        p, r, n = Fraction(c["montant"]), Fraction(c["taux_interet"]) / 1200, c["duree_mois"]
        m = Fraction(instalment(p, r, n))
        balance = p
        for k in range(1, n + 1):
            interest = Fraction(cents(balance * r))
            principal = balance if k == n else m - interest
            balance -= principal
            rows[(c["credit_id"], k)] = (
                c["date_debut"] + dt.timedelta(days=30 * k),
                cents(interest + principal),
                cents(interest),
                cents(principal),
                cents(balance),
            )
    return rows


def test_published_example():
    assert instalment(Fraction(1_000_000), Fraction(12, 1200), 12) == Decimal("88848.79")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_terms_and_schedule(spark, folder):
    path = table_dir(folder)
    loans = [r.asDict() for r in Layers(spark, path).clean("credits").collect()]
    loans = [c for c in loans if c["duree_mois"] and c["duree_mois"] > 0 and c["taux_interet"] is not None]

    terms = {r["credit_id"]: (r["mensualite"], r["date_fin"]) for r in reports.loan_terms(spark, path).collect()}
    want = expected_terms(loans)
    assert {k: terms[k] for k in want} == want

    got = {
        (r["credit_id"], r["numero_echeance"]): (
            r["date_echeance"], r["echeance"], r["interet"], r["principal"], r["solde_apres"]
        )
        for r in reports.loan_amortization_schedule(spark, path).collect()
    }
    want_rows = expected_schedule(loans)
    assert {k: got.get(k) for k in want_rows} == want_rows
    assert len(got) == len(want_rows)
    assert all(got[(c["credit_id"], c["duree_mois"])][4] == 0 for c in loans)
