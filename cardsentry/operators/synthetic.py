"""Generate labelled synthetic data at any scale: customers, legitimate transactions and fraud bursts.

Every value is a seeded hash of its row id, so tasks generate rows independently and the same seed
produces the same tables on any cluster. Fraud is generated in bursts because labels sampled independently
per row would give the velocity features no signal.
"""

import math
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    greatest,
    lit,
    make_dt_interval,
    rint,
    sequence,
    when,
)

from cardsentry import schemas
from cardsentry.functions.draws import DEFAULT_SEED, DeterministicRandom
from cardsentry.operators.ordered import Ordered
from cardsentry.operators.patterns import (
    MICRO_DOLLARS,
    OUTLIER_MULTIPLES,
    ROUND_DOLLARS,
)
from cardsentry.sources.scratch import materialize

# Dataset sizes, id offsets and date range.
N_CUSTOMERS = 45_000
TRANSACTIONS_PER_CUSTOMER = Fraction(483_000, N_CUSTOMERS)
BURSTS_PER_CUSTOMER = Fraction(3_500, N_CUSTOMERS)
FIRST_CUSTOMER_NUMBER = 100_000
FIRST_TRANSACTION_NUMBER = 1_000_001
FIRST_DAY = date(2026, 6, 1)
N_DAYS = 30

# Customers: the percentage in each region and product, and the gamma distribution of their average spend.
REGION_PERCENTAGES = {"Northeast": 22, "Midwest": 21, "South": 35, "West": 22}
PRODUCT_PERCENTAGES = {"Retail Checking": 50, "Credit Card": 35, "Personal Loan": 15}
SPEND_SHAPE, SPEND_SCALE = 3, 40

CARD_TYPES = (
    "Visa Debit",
    "Visa Credit",
    "Mastercard Debit",
    "Mastercard Credit",
    "Amex",
)

# Each merchant category's percentage of legitimate and of fraudulent transactions.
CATEGORY_PERCENTAGES = {
    "Grocery": (20, 5),
    "Gas Station": (15, 5),
    "Restaurant": (15, 5),
    "Online Retail": (15, 35),
    "Electronics": (8, 15),
    "Travel": (5, 15),
    "Utilities": (10, 2),
    "Healthcare": (5, 3),
    "Entertainment": (5, 10),
    "ATM Withdrawal": (2, 5),
}

# Legitimate transactions: mostly in the daytime, near the customer's average amount and in their home region.
DAYTIME_WEIGHTS = {hour: 6 if 8 <= hour <= 21 else 1 for hour in range(24)}
AMOUNT_SPREAD = 0.3
HOME_REGION_PROBABILITY = 0.85
AWAY_MILES = (200, 2500)
N_MERCHANT_REGIONS = 4

# Fraud bursts: a few transactions minutes apart, often at night, with amounts typical of fraud.
NIGHT_WEIGHTS = {hour: 3 if hour <= 4 else 1 for hour in range(24)}
BURST_SIZES = (2, 5)
STEP_MINUTES = (1, 14)
AMOUNT_PATTERN_PERCENTAGES = {"micro": 30, "outlier": 40, "round": 30}


def synth_customers(
    spark: SparkSession, n: int = N_CUSTOMERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n`` customers, each with a home region, product line and average transaction amount."""
    rng = DeterministicRandom(seed, "id")
    return spark.range(n).select(
        concat(lit("CUST"), col("id") + FIRST_CUSTOMER_NUMBER).alias("customer_id"),
        rng.weighted("home region", REGION_PERCENTAGES).alias("home_region"),
        rng.weighted("product", PRODUCT_PERCENTAGES).alias("product_line"),
        F.round(rng.gamma("usual spend", SPEND_SHAPE, SPEND_SCALE), 2).alias(
            "avg_txn_amt"
        ),
    )


@dataclass(frozen=True)
class Population:
    """The active customers, numbered from 1, and the merchant regions to sample from."""

    customers: DataFrame
    size: int
    merchant_regions: list[str]

    @classmethod
    def of(cls, customers_df: DataFrame) -> "Population":
        """Build a population from customers with a home region and positive average spend, and their top regions."""
        active_df = customers_df.where("home_region IS NOT NULL AND avg_txn_amt > 0")
        size = active_df.count()
        numbered_df = materialize(
            Ordered.by(active_df, [], ["customer_id"], n_rows=size)
            .numbered("number")
            .rows
        )
        region_counts_df = (
            active_df.groupBy("home_region")
            .count()
            .orderBy(desc("count"), "home_region")
        )
        return cls(
            numbered_df,
            size,
            [region for region, _ in region_counts_df.take(N_MERCHANT_REGIONS)],
        )

    def draw(self, n: int, seed: int, salt: str) -> DataFrame:
        """Sample ``n`` customers uniformly with replacement, giving each row a zero-based ``id``."""
        number = DeterministicRandom(seed, "id").integer(
            f"{salt} customer", 1, max(self.size, 1)
        )
        return (
            self.customers.sparkSession.range(n)
            .withColumn("number", number)
            .join(self.customers, "number")
        )


def synth_transactions(
    population: Population,
    n: int | None = None,
    start_date: date = FIRST_DAY,
    n_days: int = N_DAYS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``n`` legitimate transactions, by default ``TRANSACTIONS_PER_CUSTOMER`` times the population size."""
    n = math.floor(population.size * TRANSACTIONS_PER_CUSTOMER) if n is None else n
    rng = DeterministicRandom(seed, "id")
    random_region = rng.one_of("merchant region", population.merchant_regions)
    return _build_transactions(
        population.draw(n, seed, "transaction"),
        rng,
        is_fraud=0,
        number=col("id") + FIRST_TRANSACTION_NUMBER,
        time=_random_timestamp(rng, start_date, n_days, DAYTIME_WEIGHTS),
        amount=greatest(
            col("avg_txn_amt") * (1 + AMOUNT_SPREAD * rng.normal("amount")), lit(1.0)
        ),
        region=when(
            rng.fraction("at home") < HOME_REGION_PROBABILITY, col("home_region")
        ).otherwise(random_region),
    )


def fraud_bursts(
    population: Population,
    existing_df: DataFrame,
    n_bursts: int | None = None,
    start_date: date = FIRST_DAY,
    n_days: int = N_DAYS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate fraud transactions with ``burst_id`` and ``step``, using ids not present in ``existing_df``."""
    n_bursts = (
        math.ceil(population.size * BURSTS_PER_CUSTOMER)
        if n_bursts is None
        else n_bursts
    )
    burst_rng = DeterministicRandom(seed, lit("burst"), "id")
    row_rng = DeterministicRandom(seed, "id", "step")
    step = col("step")
    last_step = (burst_rng.integer("size", *BURST_SIZES) - 1).cast("int")
    delay = make_dt_interval(
        mins=(step * row_rng.integer("pace", *STEP_MINUTES)).cast("int")
    )
    pattern = row_rng.weighted("pattern", AMOUNT_PATTERN_PERCENTAGES)
    amount = (
        when(pattern == "micro", row_rng.uniform("amount", *MICRO_DOLLARS))
        .when(
            pattern == "outlier",
            row_rng.uniform("amount", *OUTLIER_MULTIPLES) * col("avg_txn_amt"),
        )
        .otherwise(row_rng.one_of("amount", ROUND_DOLLARS))
    )
    return _build_transactions(
        population.draw(n_bursts, seed, "burst").withColumn(
            "step", explode(sequence(lit(0), last_step))
        ),
        row_rng,
        (col("id") + 1).alias("burst_id"),
        step,
        is_fraud=1,
        number=_next_transaction_number(existing_df)
        + col("id") * BURST_SIZES[1]
        + step,
        time=_random_timestamp(burst_rng, start_date, n_days, NIGHT_WEIGHTS) + delay,
        amount=amount,
        region=row_rng.one_of("merchant region", population.merchant_regions),
    )


def append_bursts(transactions_df: DataFrame, bursts_df: DataFrame) -> DataFrame:
    """Union the transactions with the output of ``fraud_bursts``, dropping its burst columns."""
    return transactions_df.unionByName(bursts_df.drop("burst_id", "step"))


def _build_transactions(
    df: DataFrame,
    rng: DeterministicRandom,
    *leading_cols: Column,
    is_fraud: int,
    number: Column,
    time: Column,
    amount: Column,
    region: Column,
) -> DataFrame:
    """Build transactions from sampled customer rows, generating the columns common to both classes."""
    category_weights = {
        name: percentages[is_fraud]
        for name, percentages in CATEGORY_PERCENTAGES.items()
    }
    is_away = col("merchant_region") != col("home_region")
    columns = {
        "transaction_id": concat(lit("TXN"), number),
        "transaction_dt": time,
        "transaction_amt": rint(amount * 100) / 100,
        "card_type": rng.one_of("card", CARD_TYPES),
        "merchant_category": rng.weighted("category", category_weights),
        "customer_home_region": col("home_region"),
        "merchant_distance_miles": when(
            is_away, rint(rng.uniform("miles", *AWAY_MILES) * 10) / 10
        ).otherwise(0),
        "is_fraud": lit(is_fraud).cast("long"),
    }
    with_region_df = df.withColumn("merchant_region", region.cast("string"))
    return with_region_df.withColumns(columns).select(
        *leading_cols, *schemas.TRANSACTIONS.names
    )


def _random_timestamp(
    rng: DeterministicRandom,
    start_date: date,
    n_days: int,
    hour_weights: dict[int, int],
) -> Column:
    day = rng.integer("day", 0, n_days - 1).cast("int")
    minute = rng.integer("minute", 0, 59).cast("int")
    hour = rng.weighted("hour", hour_weights)
    return lit(start_date).cast("timestamp_ntz") + make_dt_interval(day, hour, minute)


def _next_transaction_number(existing_df: DataFrame) -> int:
    numbered_df = existing_df.where("transaction_id RLIKE '^TXN[0-9]{1,18}$'")
    [max_number] = numbered_df.selectExpr(
        "max(bigint(substr(transaction_id, 4)))"
    ).first()
    return max(FIRST_TRANSACTION_NUMBER, (max_number or 0) + 1)
