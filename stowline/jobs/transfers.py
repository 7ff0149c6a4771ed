"""Jobs that plan and check transfers between two inventories.

These jobs do not transfer any data. A plan lists the actions for a copy tool, and the inventory written
alongside it describes the store after the transfer. Results depend only on the inputs, so an
interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from stowline.jobs.results import JobResult, finished
from stowline.operators import transfers
from stowline.operators.transfers import TransferOptions
from stowline.sinks.files import write_table
from stowline.storage.workspace import materialize_measuring

DEFAULT_TRANSFER_OPTIONS = TransferOptions()


def sync(
    source: DataFrame,
    destination: DataFrame,
    output: str,
    *,
    options: TransferOptions = DEFAULT_TRANSFER_OPTIONS,
    dry_run: bool = False,
) -> JobResult:
    """Write the ``plan`` that syncs the destination with the source, and the resulting ``inventory``."""
    plan = write_table(
        transfers.plan_transfer(source, destination, options, delete=True),
        f"{output}/plan",
    )
    if not dry_run:
        write_table(
            transfers.get_destination_after_transfer(plan), f"{output}/inventory"
        )
    return finished("sync", plan)


def copy(
    source: DataFrame,
    destination: DataFrame,
    output: str,
    *,
    options: TransferOptions = DEFAULT_TRANSFER_OPTIONS,
    move: bool = False,
    dry_run: bool = False,
) -> JobResult:
    """Like :func:`sync`, but nothing is deleted at the destination.

    With ``move``, also write ``source_inventory``, excluding objects that the destination holds after
    the transfer. It is written last, so no key is ever missing from both inventories.
    """
    plan = write_table(
        transfers.plan_transfer(source, destination, options, delete=False),
        f"{output}/plan",
    )
    if not dry_run:
        write_table(
            transfers.get_destination_after_transfer(plan), f"{output}/inventory"
        )
        if move:
            write_table(
                transfers.get_source_after_move(plan), f"{output}/source_inventory"
            )
    return finished("move" if move else "copy", plan)


def check(source: DataFrame, destination: DataFrame, output: str) -> JobResult:
    """Compare two inventories, count keys by top-level folder and ``verdict``, and write the ``mismatches``."""
    is_mismatch = ~col("verdict").startswith("match")
    comparison, counts = materialize_measuring(
        transfers.check_transfer(source, destination), mismatches=count_if(is_mismatch)
    )
    write_table(comparison.filter(is_mismatch), f"{output}/mismatches")
    return finished(
        "transfer check", transfers.summarize_transfer_check(comparison), **counts
    )
