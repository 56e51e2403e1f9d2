"""Test data builders. All IDs, people and texts are synthetic, and unusual values are deliberate edge cases."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsentry import schemas
from cardsentry.sources.small import create_local_df
from tests.compare import INPUTS

EDGE_CASE_TEXTS = [
    "",
    " ",
    " South",
    "south",
    "NULL",
    "Café",
    "Café",
    "Ｋ",
    "\U0001f6d2",
    'a,"b"\\',
    "a\nb",
    "it's",
]

# Daylight saving time skips 02:00-03:00 in New York on this date.
DST_GAP_HOUR = datetime(2026, 3, 8, 2)


def at(text: str) -> datetime:
    """Parse ``MM-DD HH:MM[:SS]`` as a datetime in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def txn(transaction_id: str, time: str | datetime = "06-01 10:00", **overrides) -> dict:
    """Build a valid, non-fraudulent transaction and apply ``overrides``."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "product_line": "Checking",
        "transaction_dt": at(time) if isinstance(time, str) else time,
        "transaction_amt": 10.0,
        "card_type": "Debit",
        "merchant_category": "Grocery",
        "merchant_region": "South",
        "customer_home_region": "South",
        "merchant_distance_miles": 0.0,
        "is_fraud": 0,
    } | overrides


def transactions(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.TRANSACTIONS
) -> DataFrame:
    """Create a DataFrame from rows built by ``txn``."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def write_rows(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def read_rows(source_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def edge_case_transactions(n: int, id_prefix: str, seed: int) -> list[dict]:
    """Generate rows skewed toward one customer, one ID and a few timestamps spaced exactly at window boundaries."""
    rng = random.Random(seed)
    rows = []
    for index in range(n):
        time = DST_GAP_HOUR + timedelta(
            days=rng.choice([-36, -35, -8, -7, 0, 0, 0, 1, 2]),
            minutes=rng.choice([0, 0, 0, 15, 30, 60, 120, 179, 180, 22 * 60]),
            microseconds=rng.choice([-1, 0, 0, 0, 0, 1]),
        )
        rows.append(
            txn(
                (
                    f"{id_prefix}{index}"
                    if rng.random() < 0.85
                    else f"SHARED{rng.randrange(40)}"
                ),
                time,
                customer_id=(
                    "BUSY"
                    if rng.random() < 0.8
                    else rng.choice(["", "STEADY", "QUIET", "\U0001f6d2"])
                ),
                transaction_amt=rng.choice(
                    [
                        None,
                        -2.5,
                        0.0,
                        0.99,
                        1.0,
                        5.0,
                        5.01,
                        30.3,
                        30.29,
                        80.8,
                        100.0,
                        9e6,
                    ]
                ),
                merchant_distance_miles=rng.choice([None, 0.0, 0.0, 712.5]),
                is_fraud=int(rng.random() < 0.2),
                **{
                    column: rng.choice([None, *EDGE_CASE_TEXTS, *["South"] * 10])
                    for column in (
                        "card_type",
                        "merchant_category",
                        "merchant_region",
                        "customer_home_region",
                    )
                },
            )
        )
    adjusted_rows = [
        row | {"transaction_amt": 0.1} if row["customer_id"] == "STEADY" else row
        for row in rows
    ]
    duplicate_rows = [
        txn("ECHO", DST_GAP_HOUR, card_type=rng.choice(["Debit", "Debit", None]))
        for _ in range(n // 2)
    ]
    return adjusted_rows + duplicate_rows


def write_edge_case_source(base_dir: str, output_dir: Path) -> str:
    """Copy a source directory, appending ``edge_case_transactions`` to its historical and incremental transactions."""
    incremental_rows = [
        row | {"delivered_at": at("04-01 06:00") + timedelta(hours=6 * (index % 11))}
        for index, row in enumerate(edge_case_transactions(400, "NEW", seed=2))
    ]
    epoch_boundary_rows = [
        txn(f"OLD{second}", datetime(1970, 1, 1) + timedelta(seconds=second))
        for second in (-61, -1, 1)
    ]
    extra_rows_by_table = {
        "raw_transactions": edge_case_transactions(1500, "ODD", seed=1)
        + epoch_boundary_rows,
        "new_transactions": incremental_rows
        + [row | {"delivered_at": at("04-09 00:00")} for row in incremental_rows[:30]],
        "raw_customers": [
            {"customer_id": "BUSY", "avg_txn_amt": 10.1},
            {"customer_id": "QUIET", "avg_txn_amt": 0.0},
        ],
        "privacy_requests": [
            {
                "request_id": request_id,
                "customer_id": customer_id,
                "request_type": request_type,
                "requested_at": DST_GAP_HOUR,
            }
            for request_id, (customer_id, request_type) in enumerate(
                [
                    ("BUSY", "access"),
                    ("BUSY", "access"),
                    ("QUIET", "erasure"),
                    (None, "erasure"),
                    ("STEADY", "Access"),
                ]
            )
        ],
        "region_grants": [
            {"user_principal": user, "home_region": region}
            for user, region in [
                ("ÉVA", ""),
                ("Éva", "south"),
                ("éva", "South"),
                ("nobody", None),
            ]
        ],
    }
    for name in INPUTS:
        base_table = pq.read_table(f"{base_dir}/{name}.parquet")
        extra_table = pa.Table.from_pylist(
            extra_rows_by_table.get(name, []), base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
