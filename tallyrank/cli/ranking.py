"""Commands that rank the pages of an article dump."""

import json
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyrank.cli.arguments import (
    DUMP_INPUT_HELP,
    OUTPUT_DIR_HELP,
    add_command,
    path,
    positive,
    share,
)
from tallyrank.jobs.ingest import materialize_outlines
from tallyrank.jobs.ranking import RankingJob, RankingSettings, validate_report_request
from tallyrank.jobs.resumable import ResumableRanking
from tallyrank.operators.articles.links import distinct_links
from tallyrank.operators.graph import convergence, link_rank, page_rank
from tallyrank.operators.graph.pages import build_page_graph
from tallyrank.sources.filesystem import Location
from tallyrank.sources.reports import REPORT_LABELS
from tallyrank.sources.tables import require_path_absent, write_table
from tallyrank.sources.text_files import read_dump, read_title_list

_REPORT_HELP = "the text file to write, replacing an earlier one"
_TITLES_HELP = "a text file with one exact title per line"
_DEFAULTS = RankingSettings()


def register(subparsers) -> None:
    reports_parser = add_command(
        subparsers,
        ranking_reports,
        dump=DUMP_INPUT_HELP,
        output="the folder for the reports",
    )
    reports_parser.add_argument(
        "--titles", type=path, help=f"{_TITLES_HELP}, for the listed report"
    )
    reports_parser.add_argument(
        "--reports", nargs="+", choices=REPORT_LABELS, default=["graph"]
    )
    for parser in (
        reports_parser,
        add_command(
            subparsers, top_link_pages, dump=DUMP_INPUT_HELP, report=_REPORT_HELP
        ),
        add_command(
            subparsers, top_graph_pages, dump=DUMP_INPUT_HELP, report=_REPORT_HELP
        ),
        add_command(
            subparsers,
            top_listed_pages,
            dump=DUMP_INPUT_HELP,
            titles=_TITLES_HELP,
            report=_REPORT_HELP,
        ),
    ):
        _add_rank_options(parser)
        parser.add_argument(
            "--size", type=positive, default=_DEFAULTS.size, help="places to list"
        )
        parser.add_argument(
            "--strict", action="store_true", help="fail on a bad record"
        )
        parser.add_argument(
            "--hash32", action="store_true", help="identify pages by 32-bit ids"
        )
        parser.add_argument(
            "--state",
            type=path,
            help="where ranks are kept (default: _state beside the reports)",
        )

    _add_rank_options(
        add_command(
            subparsers, pagerank_links, dump=DUMP_INPUT_HELP, output=OUTPUT_DIR_HELP
        )
    )
    graph_parser = add_command(
        subparsers, pagerank_graph, dump=DUMP_INPUT_HELP, output=OUTPUT_DIR_HELP
    )
    _add_rank_options(graph_parser)
    mode_group = graph_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--tolerance", type=share, help="iterate until this close to the limit"
    )
    mode_group.add_argument(
        "--state", type=path, help="keep each iteration here, and resume from it"
    )


def ranking_reports(spark: SparkSession, args: Namespace) -> None:
    """Write any of the three ranking reports; on restart, rerun only the incomplete ones."""
    titles = read_title_list(spark, args.titles) if args.titles else None
    for kind in args.reports:
        validate_report_request(kind, titles)
    reports = _build_job(spark, args, args.output).write_reports(
        args.output, args.reports, titles
    )
    print(json.dumps({kind: report.figures for kind, report in reports.items()}))


def top_link_pages(spark: SparkSession, args: Namespace) -> None:
    """Report the link targets with the highest link PageRank."""
    _write_report(spark, args, "links")


def top_graph_pages(spark: SparkSession, args: Namespace) -> None:
    """Report the existing pages with the highest graph PageRank."""
    _write_report(spark, args, "graph")


def top_listed_pages(spark: SparkSession, args: Namespace) -> None:
    """Report the highest-ranked pages of a title list, reusing an earlier graph ranking."""
    _write_report(spark, args, "listed", read_title_list(spark, args.titles))


def pagerank_links(spark: SparkSession, args: Namespace) -> None:
    """Write the link PageRank of every link target to a table."""
    require_path_absent(spark, args.output)
    links = distinct_links(materialize_outlines(read_dump(spark, args.dump)))
    write_table(
        link_rank.pagerank_links(links, args.iterations, args.reset), args.output
    )


def pagerank_graph(spark: SparkSession, args: Namespace) -> None:
    """Write the graph PageRank of every existing page to a table."""
    require_path_absent(spark, args.output)
    dump = read_dump(spark, args.dump)
    if args.state:
        ranks = ResumableRanking(dump, args.state, args.iterations, args.reset).finish()
    elif args.tolerance is not None:
        graph = build_page_graph(materialize_outlines(dump))
        ranks = convergence.pagerank_converged(graph, args.tolerance, args.reset)
    else:
        graph = build_page_graph(materialize_outlines(dump))
        ranks = page_rank.pagerank_graph(graph, args.iterations, args.reset)
    write_table(ranks, args.output)


def _add_rank_options(parser: ArgumentParser) -> None:
    parser.add_argument("--iterations", type=positive, default=_DEFAULTS.iterations)
    parser.add_argument(
        "--reset", type=share, default=_DEFAULTS.reset, help="1 minus the damping"
    )


def _write_report(
    spark: SparkSession, args: Namespace, kind: str, titles: DataFrame | None = None
) -> None:
    job = _build_job(spark, args, str(Location(spark, args.report).parent))
    print(json.dumps(job.write_report(kind, args.report, titles).figures))


def _build_job(spark: SparkSession, args: Namespace, folder: str) -> RankingJob:
    settings = RankingSettings(
        args.iterations, args.reset, args.size, args.strict, args.hash32
    )
    return RankingJob(
        read_dump(spark, args.dump), args.state or f"{folder}/_state", settings
    )
