"""Banking business rules applied to whole tables: loans, card holders, ledger postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.graph import join_hot

AS_OF = dt.date(2025, 9, 1)
DAYS_PER_TERM = 30


# ---------------------------------------------------------------- loans


def monthly_instalment():
    """Fixed instalment P·r / (1 − (1+r)^−n), r = yearly % / 1200, or P / n at rate 0.

    ``log1p`` and ``expm1`` keep the digits that 1 + r and the difference lose at low rates.
    """
    p = F.col("montant").cast("double")
    r = F.col("taux_interet").cast("double") / F.lit(1200.0)
    n = F.col("duree_mois").cast("double")
    annuity = p * r / -F.expm1(-n * F.log1p(r))
    flat = F.col("montant") / F.col("duree_mois")
    raw = F.when(F.col("taux_interet") == 0, flat.cast("double")).otherwise(annuity)
    return F.bround(raw, 2).cast("decimal(15,2)")


def loan_terms(credits: DataFrame) -> DataFrame:
    """Instalment and end date (start plus 30 days per month of term) of each loan."""
    return credits.select(
        "credit_id",
        "montant",
        "taux_interet",
        "duree_mois",
        monthly_instalment().alias("mensualite"),
        "date_debut",
        F.date_add("date_debut", F.col("duree_mois") * DAYS_PER_TERM).alias("date_fin"),
    )


def loan_position(credits: DataFrame, as_of=AS_OF) -> DataFrame:
    """Amount repaid, outstanding balance and next due date from the loan's status."""
    repaid = F.col("statut") == "REMBOURSE"
    solde = F.when(repaid, F.lit(0).cast("decimal(15,2)")).otherwise(F.col("solde_restant"))
    paye = F.when(repaid, F.col("montant")).otherwise(F.col("montant") - F.col("solde_restant"))
    elapsed = F.datediff(F.lit(as_of).cast("date"), F.col("date_debut"))
    k = F.greatest(F.lit(1), F.ceil(elapsed / F.lit(DAYS_PER_TERM)).cast("int"))
    next_due = F.when(
        (F.col("statut") == "ACTIF") & (k <= F.col("duree_mois")),
        F.date_add("date_debut", k * DAYS_PER_TERM),
    )
    return credits.select(
        "credit_id",
        "statut",
        "montant",
        solde.cast("decimal(15,2)").alias("solde_restant"),
        paye.cast("decimal(15,2)").alias("montant_paye"),
        next_due.alias("date_prochain_paiement"),
    )


_SCHEDULE = """
aggregate(
  sequence(1, duree_mois),
  named_struct(
    'bal', cast(montant as decimal(15,2)),
    'rows', cast(array() as array<struct<k:int, interet:decimal(15,2), principal:decimal(15,2), bal:decimal(15,2)>>)
  ),
  (acc, k) -> named_struct(
    'bal', cast(acc.bal - {principal} as decimal(15,2)),
    'rows', concat(acc.rows, array(named_struct(
      'k', k,
      'interet', {interest},
      'principal', cast({principal} as decimal(15,2)),
      'bal', cast(acc.bal - {principal} as decimal(15,2))
    )))
  ),
  acc -> acc.rows
)
"""


def loan_amortization_schedule(credits: DataFrame) -> DataFrame:
    """One row per loan and instalment: interest, principal and the balance after it.

    Interest is the previous balance times r, rounded half-to-even to cents;
    the last instalment repays the remaining balance.  The recursion runs per
    loan inside one expression, over at most ``duree_mois`` steps.
    """
    interest = "cast(bround(acc.bal * taux_interet / 1200, 2) as decimal(15,2))"
    principal = f"if(k = duree_mois, acc.bal, mensualite - {interest})"
    expr = _SCHEDULE.format(interest=interest, principal=principal)
    with_terms = credits.select("credit_id", "montant", "taux_interet", "duree_mois", "date_debut").withColumn(
        "mensualite", monthly_instalment()
    )
    steps = with_terms.select("credit_id", "date_debut", F.explode(F.expr(expr)).alias("s"))
    return steps.select(
        "credit_id",
        F.col("s.k").cast("int").alias("numero_echeance"),
        F.date_add("date_debut", F.col("s.k") * DAYS_PER_TERM).alias("date_echeance"),
        (F.col("s.interet") + F.col("s.principal")).cast("decimal(15,2)").alias("echeance"),
        F.col("s.interet").alias("interet"),
        F.col("s.principal").alias("principal"),
        F.col("s.bal").alias("solde_apres"),
    )


def loan_portfolio_summary(credits: DataFrame) -> DataFrame:
    return credits.groupBy("type_credit", "statut").agg(
        F.count(F.lit(1)).alias("nb_credits"),
        F.sum("montant").cast("decimal(25,2)").alias("montant_total"),
        F.sum("solde_restant").cast("decimal(25,2)").alias("encours_total"),
        F.round(F.avg("taux_interet"), 6).cast("decimal(9,6)").alias("taux_moyen"),
    )


# ---------------------------------------------------------------- cards


def card_holders(cartes: DataFrame, comptes: DataFrame, titulaires: DataFrame) -> DataFrame:
    """Each card's account owner, the owner's name and whether it matches the name on the card."""
    owners = comptes.select("compte_id", "client_id")
    names = titulaires.select(
        "client_id",
        F.when(F.col("prenom").isNull() & F.col("nom").isNull(), None)
        .otherwise(F.concat_ws(" ", "prenom", "nom"))
        .alias("nom_client"),
    )
    j = cartes.select("carte_id", "compte_id", "nom_porteur").join(owners, "compte_id", "left")
    j = j.join(names, "client_id", "left")
    same = F.upper(F.trim(F.col("nom_client"))) == F.upper(F.trim(F.col("nom_porteur")))
    return j.select(
        "carte_id",
        "compte_id",
        "client_id",
        "nom_client",
        "nom_porteur",
        F.coalesce(same, F.lit(False)).alias("concordant"),
    )


# ---------------------------------------------------------------- ledger postings


def identified_postings(
    paiements: DataFrame,
    virements: DataFrame,
    atm: DataFrame,
    mobile: DataFrame,
    cartes: DataFrame,
) -> DataFrame:
    """The :func:`ledger_postings`, each with the ``transaction_id`` that its operation names."""
    card_account = cartes.select("carte_id", F.col("compte_id").alias("__card_account"))
    neg = -F.col("montant")

    def posting(df, table, id_col, account, kind, amount, ts):
        return df.select(
            F.lit(table).alias("source_table"),
            F.col(id_col).alias("source_id"),
            account.cast("bigint").alias("compte_id"),
            kind.alias("type_transaction"),
            amount.cast("decimal(15,2)").alias("montant"),
            F.col(ts).alias("date_transaction"),
            "statut",
            "transaction_id",
        )

    v = posting(virements, "virements", "virement_id", F.col("compte_source_id"), F.lit("TRANSFERT"), neg, "date_virement")
    p = posting(
        paiements.join(card_account, "carte_id", "left"),
        "paiements", "paiement_id", F.col("__card_account"), F.lit("PAIEMENT"), neg, "date_paiement",
    )
    op = F.col("type_operation")
    a = posting(
        atm.join(card_account, "carte_id", "left"),
        "operations_atm",
        "operation_atm_id",
        F.col("__card_account"),
        F.when(op == "RETRAIT", "RETRAIT").when(op == "DEPOT", "CREDIT").when(op == "CONSULTATION", "CONSULTATION"),
        F.when(op == "RETRAIT", neg).when(op == "DEPOT", F.col("montant")).when(op == "CONSULTATION", F.lit(0)),
        "date_operation",
    )
    debit = op.isin("PAIEMENT", "VIREMENT")
    credit = op.isin("RECHARGE", "CONSULTATION")
    m = posting(
        mobile,
        "mobile_banking",
        "mobile_id",
        F.col("compte_id"),
        F.when(debit, "DEBIT").when(credit, "CREDIT"),
        F.when(debit, neg).when(credit, F.col("montant")),
        "date_operation",
    )
    return v.unionByName(p).unionByName(a).unionByName(m)


def ledger_postings(
    paiements: DataFrame, virements: DataFrame, atm: DataFrame, mobile: DataFrame, cartes: DataFrame
) -> DataFrame:
    """Channel operations as signed postings on an account, as the source ledger records them."""
    return identified_postings(paiements, virements, atm, mobile, cartes).drop("transaction_id")


#: Fields in which a transaction should equal the posting of its operation, and the columns that say so.
COMPARED = {
    "compte_id": "compte_egal",
    "type_transaction": "type_egal",
    "montant": "montant_egal",
    "date_transaction": "date_egale",
    "statut": "statut_egal",
}


def ledger_reconciliation(postings: DataFrame, mouvements: DataFrame) -> DataFrame:
    """Each posting compared, field by field, with the account transaction that its operation names.

    ``postings`` come from :func:`identified_postings`.  ``nb_operations``
    counts the operations that name the same transaction.  Comparisons are
    NULL where the transaction doesn't exist.
    """
    ledger = mouvements.select("transaction_id", F.struct(*COMPARED).alias("ecriture")).distinct()
    claims = postings.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
    claimed = claims.agg(F.count(F.lit(1)).alias("nb_operations")).join(ledger, "transaction_id", "left")
    found = F.col("ecriture").isNotNull()
    equal = [F.when(found, F.col(c).eqNullSafe(F.col(f"ecriture.{c}"))).alias(name) for c, name in COMPARED.items()]
    return join_hot(postings.withColumn("named", F.col("transaction_id")), claimed, "transaction_id", "left").select(
        "source_table", "source_id", F.col("named").alias("transaction_id"), found.alias("trouve"), *equal, "nb_operations"
    )
