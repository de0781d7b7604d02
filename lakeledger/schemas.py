"""Declared schemas of the twelve banking source tables.

Each :class:`TableSpec` carries what the operational database declares for a
table: column order and types, NOT NULL flags, defaults, text length limits,
the primary key, the other unique keys and the foreign keys.  The cleaners,
audits and loaders derive everything they need from these specs, so a new
table is added here and nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(15, 2)
FEE = T.DecimalType(10, 2)
PCT = T.DecimalType(5, 2)
RATE = T.DecimalType(15, 6)

NOW = "now"
TODAY = "today"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    default: object = None
    max_length: int | None = None
    # False for a declared column that the nightly extract does not deliver.
    delivered: bool = True


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Column names kept back from exports and quality reports.
    secrets: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def extract_columns(self) -> list[Column]:
        return [c for c in self.columns if c.delivered]

    def extract_schema(self) -> T.StructType:
        """The schema the nightly extract arrives with."""
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.extract_columns])

    def declared_schema(self) -> T.StructType:
        """The full schema the source database declares."""
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name, dtype, *flags, default=None, n=None, delivered=True):
    return Column(name, dtype, "!" in flags, default, n, delivered)


def _fk(column, parent):
    return ForeignKey(column, parent)


TITULAIRES = TableSpec(
    "titulaires",
    (
        _c("client_id", BIGINT, "!"),
        _c("prenom", STRING, "!", n=100),
        _c("nom", STRING, "!", n=100),
        _c("email", STRING, "!", n=255),
        _c("telephone", STRING, n=20),
        _c("adresse", STRING),
        _c("ville", STRING, n=100),
        _c("pays", STRING, default="Sénégal", n=100),
        _c("date_naissance", DATE),
        _c("date_inscription", TS, default=NOW),
        _c("est_premium", BOOL, default=False),
        _c("est_actif", BOOL, default=True),
        _c("dernier_connexion", TS),
        _c("date_creation", TS, default=NOW),
        _c("date_modification", TS, default=NOW),
    ),
    unique=(("email",),),
)

COMPTES = TableSpec(
    "comptes",
    (
        _c("compte_id", BIGINT, "!"),
        _c("client_id", BIGINT),
        _c("numero_compte", STRING, "!", n=34),
        _c("type_compte", STRING, "!", n=50),
        _c("devise", STRING, default="XOF", n=3),
        _c("solde", MONEY, default="0"),
        _c("decouvert_autorise", MONEY, default="0"),
        _c("taux_interet", PCT, default="0"),
        _c("est_actif", BOOL, default=True),
        _c("date_ouverture", TS, default=NOW),
        _c("date_fermeture", TS),
        _c("date_creation", TS, default=NOW),
        _c("date_modification", TS, default=NOW),
    ),
    unique=(("numero_compte",),),
    foreign_keys=(_fk("client_id", "titulaires"),),
)

CARTES = TableSpec(
    "cartes",
    (
        _c("carte_id", BIGINT, "!"),
        _c("compte_id", BIGINT),
        _c("numero_carte", STRING, "!", n=16),
        _c("type_carte", STRING, "!", n=50),
        _c("nom_porteur", STRING, "!", n=255),
        _c("date_expiration", DATE, "!"),
        _c("cvv", STRING, "!", n=4),
        _c("code_pin", STRING, n=4),
        _c("est_active", BOOL, default=True),
        _c("limite_quotidienne", MONEY, default="1000000"),
        _c("limite_mensuelle", MONEY, default="5000000"),
        _c("est_internationale", BOOL, default=False),
        _c("date_creation", TS, default=NOW),
        _c("date_modification", TS, default=NOW),
    ),
    unique=(("numero_carte",),),
    foreign_keys=(_fk("compte_id", "comptes"),),
    secrets=("numero_carte", "cvv", "code_pin"),
)

MOUVEMENTS = TableSpec(
    "mouvements",
    (
        _c("transaction_id", BIGINT, "!"),
        _c("compte_id", BIGINT),
        _c("type_transaction", STRING, "!", n=50),
        _c("montant", MONEY, "!"),
        _c("devise", STRING, default="XOF", n=3),
        _c("date_transaction", TS, default=NOW),
        _c("description", STRING),
        _c("canal", STRING, n=50),
        _c("statut", STRING, default="EN_ATTENTE", n=20),
        _c("reference", STRING, n=100),
        _c("est_suspecte", BOOL, default=False),
        _c("frais", FEE, default="0"),
        _c("date_creation", TS, default=NOW),
    ),
    unique=(("reference",),),
    foreign_keys=(_fk("compte_id", "comptes"),),
)

PAIEMENTS = TableSpec(
    "paiements",
    (
        _c("paiement_id", BIGINT, "!"),
        _c("transaction_id", BIGINT),
        _c("carte_id", BIGINT),
        _c("beneficiaire", STRING, "!", n=255),
        _c("montant", MONEY, "!"),
        _c("devise", STRING, default="XOF", n=3),
        _c("reference_paiement", STRING, n=100),
        _c("date_paiement", TS, default=NOW),
        _c("statut", STRING, default="EN_ATTENTE", n=20),
        _c("type_paiement", STRING, n=50),
        _c("date_creation", TS, default=NOW),
    ),
    unique=(("reference_paiement",),),
    foreign_keys=(_fk("transaction_id", "mouvements"), _fk("carte_id", "cartes")),
)

VIREMENTS = TableSpec(
    "virements",
    (
        _c("virement_id", BIGINT, "!"),
        _c("compte_source_id", BIGINT),
        _c("compte_destinataire_id", BIGINT),
        _c("transaction_id", BIGINT),
        _c("montant", MONEY, "!"),
        _c("devise", STRING, default="XOF", n=3),
        _c("reference_virement", STRING, n=100),
        _c("motif", STRING),
        _c("date_virement", TS, default=NOW),
        _c("date_execution", TS),
        _c("statut", STRING, default="EN_ATTENTE", n=20),
        _c("frais", FEE, default="0"),
        _c("est_international", BOOL, default=False),
        _c("date_creation", TS, default=NOW),
    ),
    unique=(("reference_virement",),),
    foreign_keys=(
        _fk("compte_source_id", "comptes"),
        _fk("compte_destinataire_id", "comptes"),
        _fk("transaction_id", "mouvements"),
    ),
)

CREDITS = TableSpec(
    "credits",
    (
        _c("credit_id", BIGINT, "!"),
        _c("client_id", BIGINT),
        _c("type_credit", STRING, "!", n=50),
        _c("montant", MONEY, "!"),
        _c("taux_interet", PCT, "!"),
        _c("duree_mois", INT, "!"),
        _c("mensualite", MONEY, delivered=False),
        _c("solde_restant", MONEY),
        _c("statut", STRING, default="ACTIF", n=20),
        _c("date_debut", DATE, "!"),
        _c("date_fin", DATE, delivered=False),
        _c("date_prochain_paiement", DATE, delivered=False),
        _c("montant_paye", MONEY, default="0", delivered=False),
        _c("date_creation", TS, default=NOW),
        _c("date_modification", TS, default=NOW),
    ),
    foreign_keys=(_fk("client_id", "titulaires"),),
)

OPERATIONS_ATM = TableSpec(
    "operations_atm",
    (
        _c("operation_atm_id", BIGINT, "!"),
        _c("carte_id", BIGINT),
        _c("transaction_id", BIGINT),
        _c("code_atm", STRING, "!", n=20),
        _c("type_operation", STRING, "!", n=50),
        _c("montant", MONEY),
        _c("devise", STRING, default="XOF", n=3),
        _c("date_operation", TS, default=NOW),
        _c("statut", STRING, default="EN_ATTENTE", n=20),
        _c("frais", FEE, default="0"),
        _c("date_creation", TS, default=NOW),
    ),
    foreign_keys=(_fk("carte_id", "cartes"), _fk("transaction_id", "mouvements")),
)

MOBILE_BANKING = TableSpec(
    "mobile_banking",
    (
        _c("mobile_id", BIGINT, "!"),
        _c("client_id", BIGINT),
        _c("compte_id", BIGINT),
        _c("transaction_id", BIGINT),
        _c("num_telephone", STRING, "!", n=20),
        _c("type_operation", STRING, "!", n=50),
        _c("montant", MONEY),
        _c("devise", STRING, default="XOF", n=3),
        _c("reference_operation", STRING, n=100),
        _c("date_operation", TS, default=NOW),
        _c("statut", STRING, default="EN_ATTENTE", n=20),
        _c("frais", FEE, default="0"),
        _c("date_creation", TS, default=NOW),
    ),
    unique=(("reference_operation",),),
    foreign_keys=(
        _fk("client_id", "titulaires"),
        _fk("compte_id", "comptes"),
        _fk("transaction_id", "mouvements"),
    ),
)

ALERTES_FRAUDE = TableSpec(
    "alertes_fraude",
    (
        _c("alerte_id", BIGINT, "!"),
        _c("transaction_id", BIGINT),
        _c("client_id", BIGINT),
        _c("type_alerte", STRING, "!", n=50),
        _c("niveau_risque", STRING, "!", n=20),
        _c("description", STRING),
        _c("score_risque", PCT),
        _c("date_alerte", TS, default=NOW),
        _c("statut", STRING, default="OUVERTE", n=20),
        _c("date_resolution", TS),
        _c("commentaire_resolution", STRING),
        _c("date_creation", TS, default=NOW),
        _c("date_modification", TS, default=NOW),
    ),
    foreign_keys=(_fk("transaction_id", "mouvements"), _fk("client_id", "titulaires")),
)

BENEFICIAIRES = TableSpec(
    "beneficiaires",
    (
        _c("beneficiaire_id", BIGINT, "!"),
        _c("client_id", BIGINT),
        _c("prenom", STRING, "!", n=100),
        _c("nom", STRING, "!", n=100),
        _c("numero_compte", STRING, "!", n=34),
        _c("banque", STRING, n=100),
        _c("code_banque", STRING, n=50),
        _c("pays", STRING, n=100),
        _c("email", STRING, n=255),
        _c("telephone", STRING, n=20),
        _c("est_actif", BOOL, default=True),
        _c("date_creation", TS, default=NOW),
        _c("date_modification", TS, default=NOW),
    ),
    foreign_keys=(_fk("client_id", "titulaires"),),
)

TAUX_CHANGE = TableSpec(
    "taux_change",
    (
        _c("taux_change_id", BIGINT, "!"),
        _c("devise_source", STRING, "!", n=3),
        _c("devise_cible", STRING, "!", n=3),
        _c("taux", RATE, "!"),
        _c("date_taux", DATE, default=TODAY),
        _c("source", STRING, default="BCEAO", n=50),
        _c("date_creation", TS, default=NOW),
    ),
    unique=(("devise_source", "devise_cible", "date_taux"),),
)

# Source tables in load order: parents before children.
SOURCE_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        TITULAIRES,
        COMPTES,
        CARTES,
        MOUVEMENTS,
        PAIEMENTS,
        VIREMENTS,
        CREDITS,
        OPERATIONS_ATM,
        MOBILE_BANKING,
        ALERTES_FRAUDE,
        BENEFICIAIRES,
        TAUX_CHANGE,
    )
}


def spec(name: str) -> TableSpec:
    return SOURCE_TABLES[name]


def foreign_keys() -> list[tuple[str, str, str]]:
    """Every (child table, column, parent table) declared by the source."""
    return [(s.name, fk.column, fk.parent) for s in SOURCE_TABLES.values() for fk in s.foreign_keys]


@dataclass
class SchemaDiff:
    missing: list[str] = field(default_factory=list)
    extra: list[str] = field(default_factory=list)
    wrong_type: list[str] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return not (self.missing or self.extra or self.wrong_type)


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    integral = (T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(actual, integral):
        return True
    return actual == declared


def compare_schema(actual: T.StructType, columns: list[Column]) -> SchemaDiff:
    """Compare a frame's schema with declared columns; integer keys may be int or bigint."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {c.name: c.dtype for c in columns}
    diff = SchemaDiff()
    diff.missing = [n for n in want if n not in have]
    diff.extra = [n for n in have if n not in want]
    diff.wrong_type = [n for n in want if n in have and not _same_type(have[n], want[n])]
    return diff
