"""Build, analyse and export citation graphs on any file system that Spark can reach."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from citeweave.catalog import discover_jobs
from citeweave.functions.ids import vertex_id, wide_vertex_id
from citeweave.operators.mending import count_graph_errors, deduplicate_elements
from citeweave.plans import exports, files
from citeweave.session import build_session
from citeweave.sinks.documents import Layout
from citeweave.sinks.paper_files import RECORDS_PER_FILE
from citeweave.sources.deliveries import read_paper_lines
from citeweave.sources.files import read_binary_files, read_text_files, watch_text_files
from citeweave.sources.large_arrays import chunk_files, read_dump, read_large_arrays
from citeweave.sources.profiling import profile_fields
from citeweave.sources.salvage import build_salvage_report
from citeweave.sources.saved_graphs import parse_saved_graphs, read_graph_folder
from citeweave.sources.tables import read_graph_tables
from citeweave.storage.scratch import materialize
from citeweave.storage.tables import write_tables
from citeweave.streaming.paper_files import load_watched_files
from citeweave.streaming.runner import start_updates

logger = logging.getLogger(__name__)

_READERS = {
    "arrays": read_text_files,
    "lines": read_paper_lines,
    "large": read_large_arrays,
}


def _read_papers(spark: SparkSession, args: Namespace) -> DataFrame:
    return _READERS[args.layout](spark, args.input)


def _resolve_threshold(args: Namespace) -> int:
    default = exports.MIN_COMPONENT_SIZE if args.mode == exports.Mode.COMPONENTS else 0
    return default if args.threshold is None else args.threshold


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the graph of paper files, or its components, as a pair of JSON or CSV files."""
    raw_files = _read_papers(spark, args)
    exports.export_delivery(
        raw_files,
        args.output,
        args.mode,
        args.format,
        _resolve_threshold(args),
        args.vid,
        args.written,
    )


def export_stored(spark: SparkSession, args: Namespace) -> None:
    """As export, for a graph that a job has stored as vertex and edge tables."""
    graph = read_graph_tables(spark, args.input)
    valid_ids = (
        spark.read.parquet(args.valid_ids).select("vid") if args.valid_ids else None
    )
    exports.export_graph(
        graph,
        args.output,
        args.mode,
        args.format,
        _resolve_threshold(args),
        valid_ids,
        args.written,
    )


def positioned(spark: SparkSession, args: Namespace) -> None:
    """Export the graph of paper files as one document of placed nodes and numbered edges."""
    exports.export_positioned(
        _read_papers(spark, args), args.output, args.vid, args.written
    )


def node_link(spark: SparkSession, args: Namespace) -> None:
    """Export the graph of paper files as one node-link document."""
    exports.export_node_link(
        _read_papers(spark, args), args.output, args.vid, args.written
    )


def label(spark: SparkSession, args: Namespace) -> None:
    """Label the records of paper files with their components, linking through absent papers too."""
    labels = exports.label_open_graph(
        _read_papers(spark, args), f"{args.output}/delivery", args.vid
    )
    write_tables(args.output, labels=labels)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load paper files into a table, and quarantine the invalid ones."""
    files.load_delivery(_read_papers(spark, args), args.output)


def infer(spark: SparkSession, args: Namespace) -> None:
    """Load JSON arrays of any size into a table whose schema is inferred from all their records."""
    files.load_with_inferred_schema(
        read_dump(chunk_files(spark, args.input)), args.output
    )


def profile(spark: SparkSession, args: Namespace) -> None:
    """Count the values of each type under each nested key of paper files, as the table `fields`."""
    write_tables(args.output, fields=profile_fields(_read_papers(spark, args)))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Write the complete records of damaged files as valid paper files."""
    salvaged = files.repair_damaged_files(
        read_binary_files(spark, args.input), args.output
    )
    write_tables(f"{args.output}/_report", outcomes=build_salvage_report(salvaged))


def split(spark: SparkSession, args: Namespace) -> None:
    """Split JSON arrays of any size, even cut ones, into small valid paper files."""
    files.split_dump(
        read_dump(chunk_files(spark, args.input)), args.output, args.records_per_file
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of viewer files as the table `elements`, and count each graph's `faults`."""
    elements = materialize(parse_saved_graphs(read_graph_folder(spark, args.input)))
    write_tables(
        args.output,
        elements=elements,
        faults=count_graph_errors(deduplicate_elements(elements)),
    )


def mend(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a folder of viewer files as pairs without repeats or edges to missing nodes."""
    files.repair_graphs(read_graph_folder(spark, args.input), args.output, args.written)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load each paper file that appears in a folder, exactly once."""
    file_stream = watch_text_files(spark, args.input, args.files_per_batch)
    start_updates(
        file_stream, args.output, load_watched_files, args.interval
    ).awaitTermination()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on the tables of a data folder, and store what it returns as the table `result`."""
    job = discover_jobs()[args.job]
    cli_options = {"output": args.output, "vid": args.vid, "layout": args.written}
    job_kwargs = {
        name: cli_options[name]
        for name in cli_options.keys() & inspect.signature(job).parameters
    }
    tables = write_tables(args.output, result=job(spark, args.input, **job_kwargs))
    logger.info("the result is in %s", *tables.folders("result"))


_FILE_EXPORT_COMMANDS = (export, positioned, node_link)
_FOLDER_COMMANDS = (export_stored, check, mend, watch, run)
_COMMANDS = (
    *_FILE_EXPORT_COMMANDS,
    label,
    load,
    infer,
    profile,
    repair,
    split,
    *_FOLDER_COMMANDS,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="citeweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for action in _COMMANDS:
        command = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        command.set_defaults(action=action)
        if action is run:
            command.add_argument(
                "job",
                choices=sorted(discover_jobs()),
                metavar="job",
                help="one of: %(choices)s",
            )
        command.add_argument(
            "input",
            help=(
                "a folder"
                if action in _FOLDER_COMMANDS
                else "a file, a folder or a glob"
            ),
        )
        command.add_argument(
            "output", help="a folder, or for exports the start of each file's path"
        )
        commands[action] = command

    for action in (*_FILE_EXPORT_COMMANDS, label, load, profile):
        commands[action].add_argument(
            "--layout",
            choices=_READERS,
            default="arrays",
            help="an array per file, a record per line, or arrays too large for one task",
        )
    for action in (*_FILE_EXPORT_COMMANDS, label, run):
        commands[action].add_argument(
            "--wide-ids",
            dest="vid",
            action="store_const",
            const=wide_vertex_id,
            default=vertex_id,
            help="use 64-bit vertex ids, which keep the papers of a large collection apart",
        )
    for action in (*_FILE_EXPORT_COMMANDS, export_stored, mend, run):
        commands[action].add_argument(
            "--parts",
            dest="written",
            action="store_const",
            const=Layout.PARTS,
            default=Layout.FILE,
            help="write each viewer file as a folder of valid parts, straight from the executors",
        )
    for action in (export, export_stored):
        commands[action].add_argument(
            "--mode",
            choices=[mode.value for mode in exports.Mode],
            default="components",
        )
        commands[action].add_argument(
            "--format", choices=[fmt.value for fmt in exports.Format], default="json"
        )
        commands[action].add_argument(
            "--threshold",
            type=int,
            help="least component size (default 50), or least degree in mode whole (default 0)",
        )
    commands[export_stored].add_argument(
        "--valid-ids",
        help="a Parquet table whose column vid lists the ends that edges may have",
    )
    commands[split].add_argument(
        "--records-per-file", type=int, default=RECORDS_PER_FILE
    )
    commands[watch].add_argument("--files-per-batch", type=int, default=1000)
    commands[watch].add_argument(
        "--interval",
        help="keep polling this often, such as '1 minute', rather than stop",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("citeweave").setLevel(logging.INFO)
    args.action(build_session(), args)
