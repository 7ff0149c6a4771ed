"""Command-line interface. Run ``python -m stowline COMMAND --help`` for details on each job."""

import argparse
import inspect
import json
import sys
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.file_types import is_line_based_rdf
from stowline.functions.loads import PARALLELISM_LEVELS, LoaderSettings
from stowline.jobs import (
    graph_loading,
    ledger,
    loading,
    manifests,
    rdf,
    stored_objects,
    transfers,
    versioning,
)
from stowline.jobs.cancelling import cancel_loads
from stowline.jobs.repositories import create_repositories, delete_repositories
from stowline.jobs.results import JobResult
from stowline.operators.history import list_repositories
from stowline.operators.ledger import THIRTY_DAYS_SECONDS, filter_overdue_jobs
from stowline.operators.snapshots import MERGE_STRATEGIES
from stowline.operators.transfers import TransferOptions, remote
from stowline.plans import inputs, site
from stowline.plans.index import all_queries
from stowline.session import build_session
from stowline.sinks.files import write_table
from stowline.sources import tables
from stowline.sources.listing_files import ListingFiles
from stowline.storage.listing_index import RawListings
from stowline.storage.repositories import CommitNote, Repositories, read_settings
from stowline.storage.saved_ledger import SavedLedger
from stowline.storage.saved_tables import SavedTables
from stowline.streaming import load_status, output_catalog, statement_ingest, work_list
from stowline.streaming.runner import start_stream

Option = Callable[[argparse.ArgumentParser], object]

_COMMANDS: list[tuple[Callable, Sequence[Option]]] = []


def option(*names: str, **kwargs) -> Option:
    """Return a callable that adds this argument to a parser."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def flag_option(name: str, description: str) -> Option:
    return option(name, action="store_true", help=description)


def command(*options: Option) -> Callable:
    """Register a (spark, args) function as a subcommand of the same name, with its docstring as help text."""

    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, options))
        return handler

    return register


DATA_OPTION = option(
    "--data", required=True, help="the folder that holds the input tables"
)
OUTPUT_OPTION = option("--output", required=True, help="the folder to write to")
LEDGER_OPTION = option("--ledger", required=True, help="the folder of the saved ledger")
STATE_OPTION = option(
    "--state", required=True, help="the folder in which this job keeps its state"
)
NOW_OPTION = option(
    "--now", type=int, default=int(time.time()), help="the time in epoch seconds"
)
HOST_OPTION = option(
    "--host", default=site.CODE_HOST, help="the code host in dataset references"
)
BASE_IRI_OPTION = option(
    "--base-iri", default=site.BASE_IRI, help="the base of relative IRIs"
)
COMMIT_OPTIONS = (
    option("--message", required=True, help="the commit message"),
    option(
        "--meta",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="metadata to save with the commit",
    ),
)
STORE_OPTION = option(
    "--store",
    default=site.VAULT_BUCKET,
    help="the content store, as bucket or bucket/folder",
)
LISTING_FILES_OPTION = option(
    "--listing-files",
    help="read listings from the folder that holds files/md5/, not the table",
)
STAGING_OPTION = option(
    "--staging-folder",
    help="where compressed content is copied to get its extension back",
)
SOURCE_DEST_OPTIONS = (
    option("source", help="bucket or bucket/folder"),
    option("destination", help="bucket or bucket/folder"),
)
TRANSFER_OPTIONS = (
    option(
        "--filter",
        action="append",
        default=[],
        help="'+ pattern' or '- pattern'; the first match wins",
    ),
    flag_option("--checksum", "compare checksums instead of times"),
    flag_option("--ignore-times", "transfer everything"),
    flag_option("--dry-run", "write only the plan"),
)


@command(
    option("name", choices=all_queries(), metavar="NAME"),
    DATA_OPTION,
    option("--output", help="write Parquet here"),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write the result, or show its first rows if no output is given."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(truncate=60)


@command(
    option(
        "refs", nargs="*", help="https://HOST/ORG/NAME[#REV]; by default all revisions"
    ),
    DATA_OPTION,
    OUTPUT_OPTION,
    HOST_OPTION,
    STORE_OPTION,
    option("--format", default="csv", help="csv, json or md5sum"),
    option(
        "--listing-index",
        help="the folder of a saved index of parsed listings, to use and extend",
    ),
    LISTING_FILES_OPTION,
)
def manifest(spark: SparkSession, args: Namespace) -> JobResult:
    """Export a file manifest for dataset revisions."""
    return manifests.export_manifest(
        tables.DATASET_REVISIONS.read_for_parsing(spark, args.data),
        _listings(spark, args),
        remote(tables.BUCKET_OBJECTS.read(spark, args.data), args.store),
        args.output,
        store_uri=f"s3://{args.store}",
        host=args.host,
        refs=args.refs,
        formats=args.format,
        index_path=args.listing_index,
    )


@command(DATA_OPTION, STATE_OPTION, LISTING_FILES_OPTION)
def index_listings(spark: SparkSession, args: Namespace) -> JobResult:
    """Parse the directory listings that are not yet in the saved index."""
    return manifests.index_listings(_listings(spark, args), args.state)


@command(
    option(
        "names",
        nargs="*",
        help="datasets to resolve; by default those that each revision asks for",
    ),
    DATA_OPTION,
    OUTPUT_OPTION,
    HOST_OPTION,
    flag_option("--pins-first", "prefer a revision's pins to the catalog"),
    flag_option("--all-pins", "take every pin instead of names"),
)
def sources(spark: SparkSession, args: Namespace) -> JobResult:
    """Resolve the source datasets of each revision."""
    revisions = tables.DATASET_REVISIONS.read(spark, args.data)
    return manifests.resolve_source_datasets(
        revisions,
        args.output,
        host=args.host,
        pins_first=args.pins_first,
        all_pins=args.all_pins,
        names=args.names,
    )


@command(DATA_OPTION, OUTPUT_OPTION)
def provenance(spark: SparkSession, args: Namespace) -> None:
    """Trace the lineage of each dataset's outputs back to its external inputs."""
    lineage = manifests.trace_provenance(
        tables.DATASET_REVISIONS.read(spark, args.data), args.output
    )
    write_table(lineage.rows, f"{args.output}/provenance")


@command(option("tree", help="the folder that holds files/md5/"), OUTPUT_OPTION)
def check_content(spark: SparkSession, args: Namespace) -> None:
    """Verify the files in a content-addressed directory against the hashes in their keys."""
    write_table(stored_objects.scan_content(spark, args.tree), args.output)


@command(
    option("text", help="N-Triples or N-Quads: a file, folder or glob"),
    OUTPUT_OPTION,
    BASE_IRI_OPTION,
)
def build_store(spark: SparkSession, args: Namespace) -> None:
    """Encode RDF text as a triple store."""
    rdf.build_store(spark, args.text, args.output, base_iri=args.base_iri).header.show(
        truncate=False
    )


@command(option("stores", nargs="+"), OUTPUT_OPTION)
def merge_stores(spark: SparkSession, args: Namespace) -> None:
    """Merge triple stores into one."""
    rdf.merge_stores(spark, args.stores, args.output).header.show(truncate=False)


@command(option("store"))
def index_store(spark: SparkSession, args: Namespace) -> JobResult:
    """Index a triple store by predicate and by object."""
    return rdf.index_store(spark, args.store)


@command(
    option("store"),
    OUTPUT_OPTION,
    option("--compression", default="gzip", choices=rdf.EXPORT_COMPRESSIONS),
)
def export_store(spark: SparkSession, args: Namespace) -> JobResult:
    """Export a triple store as N-Triples."""
    return rdf.export_store(
        spark, args.store, args.output, compression=args.compression
    )


@command(
    option("store"),
    OUTPUT_OPTION,
    option("--sql", default=rdf.DEFAULT_QUERY, help="Spark SQL over {triples}"),
    option("--format", default="json", help="json, csv, tsv or xml"),
)
def select(spark: SparkSession, args: Namespace) -> JobResult:
    """Query a triple store and export the results."""
    return rdf.run_query(
        spark, args.store, args.output, query=args.sql, formats=args.format
    )


@command(option("text", help="a text file, or a folder of them"))
def sort(spark: SparkSession, args: Namespace) -> None:
    """Sort text in place, in byte order."""
    rdf.sort_text(spark, args.text)


@command(DATA_OPTION, LEDGER_OPTION, option("--batches", type=int, default=1))
def ledger_apply(spark: SparkSession, args: Namespace) -> JobResult:
    """Merge the table of ledger writes into the saved ledger."""
    writes = tables.LEDGER_WRITES.read(spark, args.data)
    return ledger.apply_writes(
        SavedLedger(spark, args.ledger), writes, batches=args.batches
    )


@command(
    DATA_OPTION,
    LEDGER_OPTION,
    flag_option(
        "--include-submitted", "also refresh jobs that no loader has confirmed"
    ),
)
def ledger_refresh(spark: SparkSession, args: Namespace) -> JobResult:
    """Update active jobs from the loaders' status poll responses."""
    polls = tables.STATUS_POLLS.read(spark, args.data)
    return ledger.refresh(
        SavedLedger(spark, args.ledger), polls, include_submitted=args.include_submitted
    )


@command(
    LEDGER_OPTION,
    NOW_OPTION,
    option("--max-age", type=int, default=THIRTY_DAYS_SECONDS, help="in seconds"),
)
def ledger_cleanup(spark: SparkSession, args: Namespace) -> JobResult:
    """Remove expired jobs from the ledger."""
    return ledger.remove_expired_jobs(
        SavedLedger(spark, args.ledger), now=args.now, max_age=args.max_age
    )


@command(
    LEDGER_OPTION,
    OUTPUT_OPTION,
    NOW_OPTION,
    option("--format", default="json", help="json or csv"),
)
def ledger_export(spark: SparkSession, args: Namespace) -> JobResult:
    """Export the completed jobs."""
    jobs = SavedLedger(spark, args.ledger).jobs()
    return ledger.export_completed(jobs, args.output, now=args.now, formats=args.format)


@command(
    DATA_OPTION,
    LEDGER_OPTION,
    OUTPUT_OPTION,
    NOW_OPTION,
    option("--role", required=True),
    option("--region", required=True),
    option("--parallelism", default="MEDIUM", choices=PARALLELISM_LEVELS),
    STAGING_OPTION,
    flag_option("--continue-on-error", "let a load go on after a bad record"),
    flag_option("--queue", "let the loader queue the requests"),
    flag_option("--single-cardinality", "update single-cardinality properties"),
)
def submit(spark: SparkSession, args: Namespace) -> JobResult:
    """Write load requests for the new candidates and record them in the ledger."""
    return loading.submit_loads(
        tables.LOAD_CANDIDATES.read(spark, args.data),
        SavedLedger(spark, args.ledger),
        args.output,
        settings=LoaderSettings(
            args.role,
            args.region,
            args.parallelism,
            not args.continue_on_error,
            args.queue,
            args.single_cardinality,
        ),
        now=args.now,
        staging_folder=args.staging_folder,
    )


@command(
    option("load_ids", nargs="*"),
    DATA_OPTION,
    LEDGER_OPTION,
    STATE_OPTION,
    NOW_OPTION,
    option(
        "--overdue",
        type=int,
        metavar="SECONDS",
        help="also cancel what has been in flight for longer",
    ),
)
def cancel(spark: SparkSession, args: Namespace) -> JobResult:
    """Write cancel requests for loads and record them in the ledger."""
    saved_ledger = SavedLedger(spark, args.ledger)
    load_ids = spark.createDataFrame(zip(args.load_ids), "load_id string")
    if args.overdue is not None:
        load_ids = load_ids.union(
            filter_overdue_jobs(saved_ledger.jobs(), args.now, args.overdue).select(
                "load_id"
            )
        )
    return cancel_loads(
        saved_ledger, tables.STATUS_POLLS.read(spark, args.data), load_ids, args.state
    )


@command(DATA_OPTION, LEDGER_OPTION, OUTPUT_OPTION, STAGING_OPTION)
def attach(spark: SparkSession, args: Namespace) -> JobResult:
    """Attach loader-assigned load ids to submitted jobs."""
    return loading.attach_load_ids(
        tables.LOAD_CANDIDATES.read(spark, args.data),
        SavedLedger(spark, args.ledger),
        tables.STATUS_POLLS.read(spark, args.data),
        args.output,
        former_load_ids=tables.LEDGER_WRITES.read(spark, args.data),
        staging_folder=args.staging_folder,
    )


@command(
    DATA_OPTION,
    STATE_OPTION,
    BASE_IRI_OPTION,
    option(
        "--graph-prefix",
        default=site.GRAPH_PREFIX,
        help="what precedes a dataset's name in its graph's IRI",
    ),
    flag_option("--continue-on-error", "skip bad lines instead of failing their file"),
)
def load_graphs(spark: SparkSession, args: Namespace) -> JobResult:
    """Load each dataset's current N-Triples and N-Quads files into named graphs."""
    return graph_loading.load_graphs(
        inputs.read_current_files(spark, args.data, named=is_line_based_rdf),
        tables.CONTENT_BLOBS.read(spark, args.data),
        args.state,
        base_iri=args.base_iri,
        graph_prefix=args.graph_prefix,
        fail_on_error=not args.continue_on_error,
    )


@command(
    option("load_ids", nargs="*"),
    DATA_OPTION,
    OUTPUT_OPTION,
    option("--limit", type=int),
    option("--format", default="tsv", help="tsv or json"),
)
def status(spark: SparkSession, args: Namespace) -> JobResult:
    """Export a load status report."""
    polls = tables.STATUS_POLLS.read_for_parsing(spark, args.data)
    return loading.export_status_report(
        polls,
        args.output,
        load_ids=args.load_ids,
        limit=args.limit,
        formats=args.format,
    )


@command(
    *SOURCE_DEST_OPTIONS,
    DATA_OPTION,
    OUTPUT_OPTION,
    *TRANSFER_OPTIONS,
    flag_option("--delete-excluded", "also delete what the filters leave out"),
)
def sync(spark: SparkSession, args: Namespace) -> JobResult:
    """Plan a sync that makes the destination match the source."""
    options = TransferOptions(
        args.filter, args.checksum, args.ignore_times, args.delete_excluded
    )
    return transfers.sync(
        *_read_source_and_destination(spark, args),
        args.output,
        options=options,
        dry_run=args.dry_run,
    )


@command(
    *SOURCE_DEST_OPTIONS,
    DATA_OPTION,
    OUTPUT_OPTION,
    *TRANSFER_OPTIONS,
    flag_option("--move", "remove from the source what the destination then holds"),
)
def copy(spark: SparkSession, args: Namespace) -> JobResult:
    """Plan an incremental copy that deletes nothing at the destination."""
    options = TransferOptions(args.filter, args.checksum, args.ignore_times)
    return transfers.copy(
        *_read_source_and_destination(spark, args),
        args.output,
        options=options,
        move=args.move,
        dry_run=args.dry_run,
    )


@command(*SOURCE_DEST_OPTIONS, DATA_OPTION, OUTPUT_OPTION)
def check(spark: SparkSession, args: Namespace) -> JobResult:
    """List the objects that differ between two inventories."""
    return transfers.check(*_read_source_and_destination(spark, args), args.output)


@command(
    DATA_OPTION,
    STATE_OPTION,
    *COMMIT_OPTIONS,
    option("--changes", help="pending changes; by default the data folder's"),
)
def commit(spark: SparkSession, args: Namespace) -> JobResult:
    """Commit each branch's pending changes."""
    changes = (
        spark.read.parquet(args.changes)
        if args.changes
        else tables.BRANCH_CHANGES.read(spark, args.data)
    )
    repos = Repositories.read(spark, args.data)
    return versioning.commit_changes(
        repos, changes, args.state, note=_build_commit_note(args)
    )


@command(
    DATA_OPTION,
    STATE_OPTION,
    *COMMIT_OPTIONS,
    option(
        "--source",
        help="the branch to merge; by default every branch gets a trial merge",
    ),
    option("--destination", default=site.MAIN_BRANCH),
    option("--strategy", default="none", choices=MERGE_STRATEGIES),
    flag_option(
        "--as-edits", "save only how each merged tree differs from the destination's"
    ),
)
def merge(spark: SparkSession, args: Namespace) -> JobResult:
    """Run a three-way merge of branches against their merge base."""
    return versioning.merge_branches(
        Repositories.read(spark, args.data),
        args.state,
        note=_build_commit_note(args),
        strategy=args.strategy,
        destination=args.destination,
        source=args.source,
        as_edits=args.as_edits,
    )


@command(
    option("source", help="such as s3://bucket/exports/{repo}/"),
    option("destination"),
    DATA_OPTION,
    STATE_OPTION,
    *COMMIT_OPTIONS,
)
def import_folder(spark: SparkSession, args: Namespace) -> JobResult:
    """Commit a bucket folder to each repository's main branch without copying it."""
    return versioning.import_folder(
        Repositories.read(spark, args.data),
        tables.BUCKET_OBJECTS.read(spark, args.data),
        args.state,
        source_folder=args.source,
        destination_folder=args.destination,
        note=_build_commit_note(args),
    )


@command(DATA_OPTION, STATE_OPTION, STORE_OPTION, *COMMIT_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> JobResult:
    """Commit each dataset's current files to the repository with the same name."""
    return versioning.publish_datasets(
        Repositories.read(spark, args.data),
        inputs.read_current_files(spark, args.data, "rev"),
        inputs.inventory(spark, args.data, args.store),
        args.state,
        store_uri=f"s3://{args.store}",
        note=_build_commit_note(args),
    )


@command(
    DATA_OPTION,
    STATE_OPTION,
    option("--amount", type=int, default=100),
    option("--after", help="the last name seen"),
)
def repositories(spark: SparkSession, args: Namespace) -> None:
    """List one page of repositories."""
    saved_tables = SavedTables(spark, args.state)
    repos = Repositories.read(spark, args.data).with_saved(saved_tables)
    page_df = list_repositories(
        repos.branches,
        repos.commits,
        repos.objects,
        site.MAIN_BRANCH,
        args.amount,
        args.after,
        read_settings(saved_tables),
    )
    page_df.orderBy("repo_no").show(args.amount, truncate=False)


@command(
    option("name"),
    option("namespace", help="where its objects lie"),
    DATA_OPTION,
    STATE_OPTION,
    option("--default-branch"),
)
def create_repository(spark: SparkSession, args: Namespace) -> JobResult:
    """Create an empty repository."""
    request = spark.createDataFrame(
        [(args.name, args.namespace, args.default_branch)],
        "repo string, storage_namespace string, default_branch string",
    )
    repos = Repositories.read(spark, args.data)
    return create_repositories(
        repos, request, args.state, note=CommitNote("Repository created")
    )


@command(option("names", nargs="+"), DATA_OPTION, STATE_OPTION)
def delete_repository(spark: SparkSession, args: Namespace) -> JobResult:
    """Delete repositories and list the object addresses that are no longer referenced."""
    names = spark.createDataFrame(zip(args.names), "repo string")
    changes = tables.BRANCH_CHANGES.read(spark, args.data)
    return delete_repositories(
        Repositories.read(spark, args.data), changes, names, args.state
    )


@command(
    option("operation", choices=versioning.FOLDER_OPERATIONS),
    option("folder"),
    option("new_folder", nargs="?"),
    DATA_OPTION,
    STATE_OPTION,
    OUTPUT_OPTION,
)
def change_folder(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the pending changes that move, copy or remove a folder in every branch."""
    return versioning.change_folder(
        Repositories.read(spark, args.data).with_saved(SavedTables(spark, args.state)),
        args.output,
        operation=args.operation,
        folder=args.folder,
        new_folder=args.new_folder,
        first_change_id=time.time_ns(),
    )


@command(
    option(
        "kind",
        choices=("load-states", "status-changes", "statements", "work-list", "catalog"),
    ),
    option("source", help="the folder in which Parquet files arrive"),
    STATE_OPTION,
    BASE_IRI_OPTION,
    option("--ledger", help="for work-list: the saved ledger"),
    option("--every", help="such as '1 minute'; by default take what is there and end"),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a saved table as files arrive."""
    if args.kind == "work-list":
        if not args.ledger:
            raise ValueError("work-list needs --ledger")
        jobs = SavedLedger(spark, args.ledger).jobs()
        table = tables.LOAD_CANDIDATES
        batch_handler = partial(work_list.update_work_list, jobs=jobs)
    else:
        table, batch_handler = {
            "load-states": (tables.STATUS_POLLS, load_status.update_states),
            "status-changes": (tables.STATUS_POLLS, load_status.update_changes),
            "statements": (
                tables.RDF_LINES,
                partial(statement_ingest.ingest_lines, base_iri=args.base_iri),
            ),
            "catalog": (tables.DATASET_REVISIONS, output_catalog.update_catalog),
        }[args.kind]
    start_stream(
        spark, table, args.source, args.state, batch_handler, every=args.every
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print any job metrics as JSON. Return exit code 2 for an invalid request."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in all_queries().items():
            print(f"{name:28} {inspect.getdoc(query_fn)}")
        return 0
    try:
        result = args.run(build_session(args.master), args)
    except (ValueError, FileNotFoundError) as error:
        print(f"stowline {args.command}: {error}", file=sys.stderr)
        return 2
    if isinstance(result, JobResult):
        print(json.dumps(result.figures))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stowline")
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the ready-made queries.")
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def _listings(spark: SparkSession, args: Namespace) -> RawListings:
    if args.listing_files:
        return ListingFiles(spark, args.listing_files)
    return tables.DIR_LISTINGS.read_for_parsing(spark, args.data)


def _build_commit_note(args: Namespace) -> CommitNote:
    return CommitNote(
        message=args.message,
        metadata=dict(pair.partition("=")[::2] for pair in args.meta),
    )


def _read_source_and_destination(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    objects = tables.BUCKET_OBJECTS.read(spark, args.data)
    return remote(objects, args.source), remote(objects, args.destination)
