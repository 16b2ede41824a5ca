"""Jobs that write feed files from synthetic data, simulation tables or archived receipts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketloom.folders import materialize, save_table
from basketloom.jobs.parameters import validate_output_paths, require_non_empty
from basketloom.operators import quality, synthesis, transactions
from basketloom.sources.feed import write_transactions


@dataclass(frozen=True)
class RunWindow:
    """A run's time window: the open interval (`warm_up`, `horizon`), in days since epoch day `start_day`."""

    warm_up: float = 1.0
    horizon: float = 100.0
    start_day: float = 20_000.0


def _quarantine_invalid_rows(validated_df: DataFrame, path: str) -> DataFrame:
    save_table(validated_df.filter("reason IS NOT NULL"), path)
    return validated_df.filter("reason IS NULL").drop("reason")


def run_generate(
    shoppers: DataFrame,
    stores: DataFrame,
    catalogue: DataFrame,
    *,
    output_path: str,
    seed: int = 42,
    per_customer: int = 10,
    window: RunWindow = RunWindow(),
) -> None:
    """Generate deterministic load-test transactions for every shopper, overwriting existing output."""
    require_non_empty(output_path=output_path, seed=seed, per_customer=per_customer)
    validate_output_paths(
        shoppers.sparkSession, [shoppers, stores, catalogue], [output_path]
    )
    receipts = synthesis.generate_receipts(
        shoppers,
        stores,
        catalogue,
        seed=seed,
        per_customer=per_customer,
        warm_up=window.warm_up,
        horizon=window.horizon,
        start_day=window.start_day,
    )
    write_transactions(receipts, output_path)


def run_assemble(
    headers: DataFrame,
    entries: DataFrame,
    shoppers: DataFrame,
    stores: DataFrame,
    *,
    output_path: str,
    set_aside_path: str,
    window: RunWindow = RunWindow(),
) -> None:
    """Denormalize headers, basket entries, customers and stores into feed files, shifting times to epoch days.

    Headers with an unknown customer or store are quarantined under `set_aside_path` with a rejection reason.
    """
    require_non_empty(output_path=output_path, set_aside_path=set_aside_path)
    validate_output_paths(
        headers.sparkSession,
        [headers, entries, shoppers, stores],
        [output_path, set_aside_path],
    )
    filtered_headers = transactions.filter_time_range(
        headers, window.warm_up, window.horizon
    )
    valid_headers = _quarantine_invalid_rows(
        materialize(
            transactions.attach_customer_and_store(filtered_headers, shoppers, stores)
        ),
        set_aside_path,
    )
    receipts = transactions.attach_baskets(valid_headers, entries)
    write_transactions(
        transactions.shift_times(receipts, window.start_day), output_path
    )


def run_export(receipts: DataFrame, *, output_path: str, set_aside_path: str) -> None:
    """Write receipts as feed files. Those that would make a malformed line go to `set_aside_path`."""
    require_non_empty(output_path=output_path, set_aside_path=set_aside_path)
    validate_output_paths(
        receipts.sparkSession, [receipts], [output_path, set_aside_path]
    )
    write_transactions(
        _quarantine_invalid_rows(quality.validate_for_export(receipts), set_aside_path),
        output_path,
    )
