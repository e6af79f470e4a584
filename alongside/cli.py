"""Command-line interface with one subcommand per job. Exits with 0 on success, 1 on failure and 2 on usage errors."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from alongside import __version__, schemas
from alongside.days import DateRange
from alongside.jobs.daily import detect_and_merge, run_day
from alongside.jobs.detect import DetectJob
from alongside.jobs.masks import write_mask
from alongside.jobs.merge import MergeJob
from alongside.jobs.positions import write_neighbor_counts
from alongside.jobs.reassign import update_segment_map
from alongside.operators.detection import DetectionConfig
from alongside.operators.merging import MergeConfig
from alongside.operators.raster import Threshold
from alongside.operators.resample import Grid
from alongside.plans.catalog import QUERIES
from alongside.session import build_session
from alongside.sources.readers import read
from alongside.sources.shards import consolidate_day_shards
from alongside.sources.table import MonthlyTable

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("alongside").setLevel(options.log_level)
    try:
        options.action(spark or build_session(options.master), options)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "alongside", description="Find and analyse meetings of vessels at sea."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    detect_options = (
        _add_source_options,
        _add_raw_table_options,
        _add_detection_options,
    )
    add_command("detect", _detect, _add_range_options, *detect_options)
    add_command(
        "merge",
        _merge,
        _add_required_range_options,
        _add_raw_table_options,
        _add_merge_options,
    )
    add_command(
        "run", _run, _add_required_range_options, *detect_options, _add_merge_options
    )

    daily = add_command("daily", _daily, *detect_options, _add_merge_options)
    daily.add_argument(
        "--day", required=True, type=date.fromisoformat, help="the UTC day to add"
    )

    backfill = add_command("backfill", _backfill, _add_range_options, *detect_options)
    backfill.add_argument(
        "--days-per-step",
        type=int,
        default=1,
        help="days computed and committed together",
    )
    backfill.add_argument(
        "--max-steps",
        type=int,
        help="stop after this many steps; the next start carries on",
    )
    backfill.add_argument(
        "--afresh",
        action="store_true",
        help="also redo the days that are recorded as finished",
    )

    reprocess = add_command(
        "reprocess-late", _reprocess_late, _add_range_options, *detect_options
    )
    reprocess.add_argument(
        "--received-since",
        type=_parse_utc_time,
        help="ignore reports that arrived before this time",
    )

    neighbors = add_command(
        "count-neighbors",
        _count_neighbors,
        _add_range_options,
        _add_source_options,
        _add_target_option,
    )
    neighbors.add_argument("--radius-km", type=float, default=0.5)

    reassign = add_command("reassign", _reassign, _add_target_option)
    reassign.add_argument(
        "--changes", required=True, help="location of the log of reassignments"
    )
    reassign.add_argument(
        "--initial",
        help="location of the map to start from if the target does not exist",
    )

    sparsify = add_command("sparsify", _sparsify, _add_target_option)
    sparsify.add_argument(
        "--strips", required=True, help="location of the raster strips"
    )
    sparsify.add_argument("--layer", required=True)
    sparsify.add_argument(
        "--threshold", type=float, default=0.5, help="cells above this are masked"
    )
    sparsify.add_argument(
        "--invert",
        action="store_true",
        help="mask the cells at or below the threshold instead",
    )

    import_raw = add_command("import-raw", _import_raw, _add_target_option)
    import_raw.add_argument(
        "--source", required=True, help="location of existing raw encounters"
    )

    consolidate = add_command(
        "consolidate", _consolidate, _add_range_options, _add_target_option
    )
    consolidate.add_argument(
        "--shards", required=True, help="folder that holds the shards"
    )
    consolidate.add_argument(
        "--prefix", default="raw_", help="start of the shards' names, before yyyyMMdd"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--data-dir", required=True, help="folder with one TABLE.parquet per table"
    )
    query.add_argument(
        "--output",
        help="new folder to write the result to; without it, the first rows are shown",
    )
    return parser


def _add_range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start-date", required=True, type=date.fromisoformat, help="first UTC day"
    )
    parser.add_argument(
        "--end-date",
        type=date.fromisoformat,
        help="last UTC day, included; by default the first",
    )


def _add_required_range_options(parser: ArgumentParser) -> None:
    """Require both dates: a merge overwrites the whole table, so the range must not default to a single day."""
    parser.add_argument(
        "--start-date", required=True, type=date.fromisoformat, help="first UTC day"
    )
    parser.add_argument(
        "--end-date",
        required=True,
        type=date.fromisoformat,
        help="last UTC day, included",
    )


def _add_target_option(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="path of the table to write")


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        action="append",
        help="[ID::]location of position reports; repeatable",
    )


def _add_raw_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--raw-table",
        required=True,
        help="path or DATABASE.TABLE of the raw encounter table",
    )
    parser.add_argument(
        "--label",
        action="append",
        default=[],
        type=_parse_label,
        help="KEY=VALUE to store; repeatable",
    )


def _add_detection_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("detection")
    group.add_argument(
        "--max-distance-km", type=float, default=DetectionConfig.max_distance_km
    )
    group.add_argument(
        "--min-minutes",
        type=float,
        default=DetectionConfig.min_minutes,
        help="shortest raw encounter",
    )
    group.add_argument(
        "--max-neighbors", type=int, default=DetectionConfig.max_neighbors
    )
    group.add_argument(
        "--ssvid-filter",
        help="transmitters to use: a list, a SQL query, or @path of a file with either",
    )
    group.add_argument(
        "--no-extrapolation",
        action="store_true",
        help="do not extend tracks beyond their fixes",
    )
    group.add_argument(
        "--corrected",
        action="store_true",
        help="use true headings, and the short way across 180",
    )


def _add_merge_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("merging")
    group.add_argument(
        "--merged-table",
        required=True,
        help="path or DATABASE.TABLE of the encounter table",
    )
    group.add_argument(
        "--segment-map",
        required=True,
        action="append",
        help="[ID::]location[#FEED]; repeatable",
    )
    group.add_argument(
        "--spatial-measures",
        required=True,
        help="location of the shore and port distances",
    )
    group.add_argument("--bad-segments", help="location of the segments to leave out")
    group.add_argument(
        "--gap-hours",
        type=float,
        default=MergeConfig.gap_hours,
        help="a pause this long ends a meeting",
    )
    group.add_argument(
        "--min-merged-minutes",
        type=float,
        help="shortest encounter; by default there is no limit",
    )
    group.add_argument(
        "--min-port-distance-km", type=float, default=MergeConfig.min_port_distance_km
    )
    group.add_argument(
        "--normalize-gridcodes",
        action="store_true",
        help="keep meetings at 0 and 180 degrees",
    )


def _parse_label(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_date_range(options: Namespace) -> DateRange:
    return DateRange(options.start_date, options.end_date or options.start_date)


def _build_detect_job(options: Namespace) -> DetectJob:
    grid = Grid(
        extrapolate=not options.no_extrapolation,
        true_headings=options.corrected,
        shortest_way=options.corrected,
    )
    config = DetectionConfig(
        options.max_distance_km, options.min_minutes, options.max_neighbors, grid
    )
    return DetectJob(
        options.source,
        options.raw_table,
        config,
        options.ssvid_filter,
        dict(options.label),
    )


def _build_merge_job(options: Namespace) -> MergeJob:
    return MergeJob(
        raw=options.raw_table,
        segment_maps=options.segment_map,
        spatial_measures=options.spatial_measures,
        bad_segments=options.bad_segments,
        target=options.merged_table,
        merging=MergeConfig(
            options.gap_hours,
            options.min_merged_minutes,
            options.min_port_distance_km,
            options.normalize_gridcodes,
        ),
        labels=dict(options.label),
    )


def _detect(spark: SparkSession, options: Namespace) -> None:
    """Detect raw encounters, replacing those of the given days."""
    _build_detect_job(options).run(spark, _get_date_range(options))


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the encounter table from the raw encounters of the given days."""
    _build_merge_job(options).run(spark, _get_date_range(options))


def _run(spark: SparkSession, options: Namespace) -> None:
    """Detect on the given days, then merge everything up to the last of them."""
    detect_and_merge(
        spark,
        _build_detect_job(options),
        _build_merge_job(options),
        _get_date_range(options),
    )


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Detect on one day, then merge everything up to that day."""
    run_day(spark, _build_detect_job(options), _build_merge_job(options), options.day)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Detect over a long range in steps, skipping the days that an earlier start finished."""
    job = _build_detect_job(options)
    remaining = job.backfill(
        spark,
        _get_date_range(options),
        options.days_per_step,
        options.max_steps,
        options.afresh,
    )
    log.info("%d days are left to do", len(remaining))


def _reprocess_late(spark: SparkSession, options: Namespace) -> None:
    """Detect again on the days that received reports after their daily run."""
    reprocessed = _build_detect_job(options).reprocess_late(
        spark, _get_date_range(options), options.received_since
    )
    log.info("recomputed %d days", len(reprocessed))


def _count_neighbors(spark: SparkSession, options: Namespace) -> None:
    """Store how many other segments are near each segment at each grid instant."""
    write_neighbor_counts(
        spark,
        options.source,
        options.target,
        _get_date_range(options),
        options.radius_km,
    )


def _reassign(spark: SparkSession, options: Namespace) -> None:
    """Apply a log of reassignments to a stored segment map."""
    initial_map = (
        read(spark, options.initial, schemas.SEGMENT_INFO) if options.initial else None
    )
    update_segment_map(
        spark,
        options.target,
        read(spark, options.changes, schemas.SEGMENT_CHANGES),
        initial_map,
    )


def _sparsify(spark: SparkSession, options: Namespace) -> None:
    """Threshold a layer of the global raster into a compact mask."""
    threshold = Threshold(options.layer, options.threshold, options.invert)
    write_mask(
        read(spark, options.strips, schemas.RASTER_STRIPS), threshold, options.target
    )


def _import_raw(spark: SparkSession, options: Namespace) -> None:
    """Start a raw table that detection can maintain from raw encounters kept elsewhere."""
    table = MonthlyTable(spark, options.target, schemas.RAW_ENCOUNTERS)
    if table.exists:
        raise FileExistsError(f"there is a table at {options.target} already")
    table.overwrite(
        read(spark, options.source, table.schema),
        {"sources": {"raw_encounters": options.source}},
    )


def _consolidate(spark: SparkSession, options: Namespace) -> None:
    """Bring day shards of raw encounters into a monthly table."""
    consolidate_day_shards(
        spark,
        options.shards,
        options.prefix,
        schemas.RAW_ENCOUNTERS,
        _get_date_range(options),
        options.target,
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made queries on a data set."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
