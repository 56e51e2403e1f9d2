"""Full refresh pipeline, from the source files to the published mart, in one Spark application."""

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from cardsentry import tables
from cardsentry.errors import StepFailedError
from cardsentry.operators.features import busy_customers
from cardsentry.operators.logistic import Model
from cardsentry.operators.mart import mart_from_features
from cardsentry.plans import layers
from cardsentry.plans.erasures import exclude_erased_customers
from cardsentry.plans.evaluation import evaluate_models
from cardsentry.plans.training import Examples
from cardsentry.schemas import LONG, TEXT, build_schema
from cardsentry.sources import inputs, raw_zone
from cardsentry.sources.csv_export import export_csv, read_export
from cardsentry.sources.files import Folder
from cardsentry.sources.model_store import save_logistic
from cardsentry.sources.outputs import VersionedOutput
from cardsentry.sources.raw_zone import RawZone
from cardsentry.sources.receipts import RECEIPTS
from cardsentry.sources.scratch import scratch_scope
from cardsentry.sources.small import log_report, create_local_df
from cardsentry.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

RAW_LAYERS = {
    "raw_transactions": raw_zone.TRANSACTIONS,
    "raw_customers": raw_zone.CUSTOMERS,
}


class Site:
    """The raw zone, warehouse, models, reports, exports and run state under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = RawZone(spark, root)
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.model_dir = f"{root}/models"
        self.report_dir = f"{root}/reports"
        self.export_dir = f"{root}/exports"
        self.runs = Folder(spark, f"{root}/runs")

    def completeness(self) -> dict[str, bool]:
        """Return whether each layer was fully written."""
        raw_status = {
            layer: self.raw.store.is_complete(dataset)
            for layer, dataset in RAW_LAYERS.items()
        }
        return raw_status | {
            table.name: self.warehouse.is_complete(table) for table in tables.LAYERS
        }

    def layers(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each layer, from raw to mart."""
        raw_dfs = {
            layer: self.raw.read(dataset) for layer, dataset in RAW_LAYERS.items()
        }
        return raw_dfs | {
            table.name: self.warehouse.read(table) for table in tables.LAYERS
        }

    def export_mart(self) -> None:
        """Export the mart to CSV, replacing the previous export."""
        path = export_csv(
            self.warehouse.read(tables.MART), self.export_dir, tables.MART.name
        )
        log.info("the mart's export is now %s", path)

    def exported_mart(self) -> DataFrame:
        """Read the mart's CSV export."""
        return read_export(
            self.spark, self.export_dir, tables.MART.name, tables.MART.schema
        )

    def obsolete(self, target_tables: Iterable[Table]) -> list[str]:
        """List the superseded or incomplete folders of ``target_tables``, reports and exports."""
        folders = [
            folder
            for table in target_tables
            for folder in self.warehouse.obsolete(table)
        ]
        folders += self.warehouse.abandoned()
        for directory in (self.report_dir, self.export_dir):
            for name in Folder(self.spark, directory).list():
                folders += VersionedOutput(self.spark, directory, name).obsolete()
        return [folder.path for folder in folders]


@dataclass
class FullRefresh:
    """Rebuilds a lakehouse from ``source_dir``. Passing a ``model`` skips evaluation and refitting.

    Each step reads its output tables back for reporting. ``sizes`` holds the counts from the latest run.
    """

    site: Site
    source_dir: str
    model: Model | None = None
    sizes: layers.CountsByTable = field(default_factory=dict, init=False)
    _encoded: Examples | None = field(default=None, init=False, repr=False)

    def run(self, run_id: str | None = None, export: bool = True) -> None:
        """Run the steps in order, stopping at the first failure. ``export`` enables the CSV export step.

        Reruns are always safe. Reusing a ``run_id`` skips the steps that already completed.
        """
        self.sizes, self._encoded = {}, None
        marker_dir = self.site.runs / (run_id or uuid.uuid4().hex)
        for name, step in self.steps(export).items():
            if marker_dir.has(name):
                log.info("step %s finished in an earlier attempt", name)
                continue
            start_time = time.monotonic()
            try:
                with scratch_scope(self.site.spark):
                    step()
            except Exception as error:
                log.error(
                    "step %s failed after %.1f s: %s",
                    name,
                    time.monotonic() - start_time,
                    error,
                )
                raise StepFailedError(name) from error
            marker_dir.write_text(name)
            log.info("step %s succeeded in %.1f s", name, time.monotonic() - start_time)

    def steps(self, export: bool) -> dict[str, Callable[[], None]]:
        """Return the steps by name. Each depends on earlier steps only through their persisted output."""
        load_steps = {
            "land": self.land,
            "stage": self.stage,
            "gate": self.gate,
            "features": self.derive_features,
        }
        evaluation_steps = {"evaluate": self.evaluate} if self.model is None else {}
        export_steps = {"export": self.site.export_mart} if export else {}
        return load_steps | evaluation_steps | {"mart": self.publish} | export_steps

    def land(self) -> None:
        """Ingest the source files into the raw zone."""
        spark, raw = self.site.spark, self.site.raw
        raw.land_transactions(inputs.TRANSACTIONS.read(spark, self.source_dir))
        raw.land_customers(inputs.CUSTOMERS.read(spark, self.source_dir))

    def stage(self) -> None:
        """Stage all raw data, excluding erased customers, and record which deliveries were loaded."""
        raw = self.site.raw
        warehouse = self.site.warehouse
        raw_dfs = (
            exclude_erased_customers(warehouse, raw.read(dataset))
            for dataset in RAW_LAYERS.values()
        )
        [profile] = log_report(
            log, "staging", layers.stage(warehouse, *raw_dfs, with_fraud=True)
        )
        self.sizes[tables.STAGED_TRANSACTIONS.name] = layers.TableCounts(
            profile.txn_count, profile.fraud_count
        )
        self.sizes[tables.STAGED_CUSTOMERS.name] = layers.TableCounts(
            profile.cust_count
        )
        warehouse.replace(RECEIPTS, raw.receipts())

    def gate(self) -> None:
        """Run the quality gate and overwrite the clean and quarantine tables."""
        layers.run_quality_gate(
            self.site.warehouse,
            self.site.warehouse.read(tables.STAGED_TRANSACTIONS),
            self.sizes,
        )

    def derive_features(self) -> None:
        """Rebuild the feature table from the clean table."""
        self._encoded = None
        clean_df = self.site.warehouse.read(tables.CLEAN)
        hot_slices = busy_customers(
            clean_df, n_rows=layers.get_known_row_count(self.sizes, tables.CLEAN)
        )
        layers.store_features(self.site.warehouse, clean_df, hot_slices, self.sizes)

    def evaluate(self) -> None:
        """Evaluate both models on the test set and save the reports."""
        evaluate_models(self._examples()).keep_reports(self.site.report_dir)

    def publish(self) -> None:
        """Overwrite the mart. Unless a model is supplied, refit one on all usable rows and save it."""
        warehouse = self.site.warehouse
        model = self.model or self._examples().fit_logistic()
        layers.publish_mart(
            warehouse,
            mart_from_features(warehouse.read(tables.FEATURES), model),
            model,
            self.sizes,
        )
        if self.model is None:
            save_logistic(self.site.spark, model, self.site.model_dir)

    def _examples(self) -> Examples:
        """Return the feature table as examples, memoized so that evaluation and refitting share one encoding."""
        if self._encoded is None:
            self._encoded = Examples.of(self.site.warehouse.read(tables.FEATURES))
        return self._encoded


def count_layer_rows(
    layer_dfs: Mapping[str, DataFrame],
    flag_col: str,
    count_col: str,
    known_counts: Mapping[str, tuple] | None = None,
) -> DataFrame:
    """Return each layer's row count and, as ``count_col``, the number of rows where ``flag_col`` is 1.

    ``count_col`` is null for layers without ``flag_col``. Layers in ``known_counts`` are not rescanned.
    """

    def count_rows(layer: str, df: DataFrame) -> DataFrame:
        if known_counts and layer in known_counts:
            schema = build_schema(layer=TEXT, n_rows=LONG, **{count_col: LONG})
            return create_local_df(
                df.sparkSession, [(layer, *known_counts[layer])], schema
            )
        count_sql = (
            f"count_if({flag_col} = 1)" if flag_col in df.columns else "bigint(NULL)"
        )
        return df.agg(
            lit(layer).alias("layer"),
            count("*").alias("n_rows"),
            expr(count_sql).alias(count_col),
        )

    return reduce(
        DataFrame.union, (count_rows(layer, df) for layer, df in layer_dfs.items())
    )
