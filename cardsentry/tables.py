"""Table definitions for the warehouse layers, in pipeline order."""

from cardsentry import schemas
from cardsentry.sources.warehouse import Table

_CUSTOMER = ("customer_id",)

STAGED_TRANSACTIONS = Table("stg_transactions", schemas.TRANSACTIONS)
STAGED_CUSTOMERS = Table("stg_customers", schemas.CUSTOMERS, time_column=None)
CLEAN = Table(
    "dq_clean_transactions",
    schemas.TRANSACTIONS,
    key=("transaction_id",),
    is_unique=True,
    group=_CUSTOMER,
)
# Only an ID's first occurrence is ever superseded, and its failure reasons distinguish it from the duplicates.
QUARANTINE = Table(
    "dq_quarantine_transactions",
    schemas.QUARANTINE,
    key=("transaction_id", "failure_reasons"),
)
# A new amount changes all of a customer's z-scores, so features are replaced per customer.
FEATURES = Table(
    "features_transactions", schemas.FEATURES, key=_CUSTOMER, group=_CUSTOMER
)
MART = Table("fraud_mart", schemas.MART, key=("transaction_id",), group=_CUSTOMER)

LAYERS = (STAGED_TRANSACTIONS, STAGED_CUSTOMERS, CLEAN, QUARANTINE, FEATURES, MART)

# IDs whose invalid first occurrence was purged from quarantine. Later occurrences still count as duplicates.
EXPIRED_FIRST_COPIES = Table(
    "expired_first_copies",
    schemas.build_schema(transaction_id=schemas.TEXT, transaction_dt=schemas.TIME),
    key=("transaction_id",),
    time_column=None,
)
