"""Command-line interface. Each job is a function whose parameters define the subcommand's arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spate import queries
from spate.functions.projection import GEOGRAPHIC_EPSG, MERCATOR_EPSG
from spate.operators import differences
from spate.operators.pyramid import MEAN, NEAREST
from spate.operators.requests import ALL_ROUTES
from spate.operators.rising import STUDY_LEVELS
from spate.operators.spikes import SPIKE_THRESHOLD
from spate.plans import exports, ingest, service, updates
from spate.plans.repair import remove_layer_spikes, fill_layer_voids
from spate.plans.study import validate_zones, run_study
from spate.runtime import start_session, generate_unique_name
from spate.sources import schemas
from spate.sources.buckets import write_bucketed_layer
from spate.sources.catalog import Catalog, open_layer_source
from spate.sources.dataset import Dataset
from spate.sources.logs import Landing
from spate.streaming import answers, layers

_EXIT_NOTHING_ACCEPTED = 1
_MAX_LEVELS_SHOWN = 1000


def ingest_base(
    spark: SparkSession, files: str, catalog: str, *, base_layer: str
) -> int:
    """Ingest a directory of EPSG:4269 GeoTIFF files into the base layer."""
    result = ingest.ingest_base_layer(files, Catalog(spark, catalog), base_layer)
    return 0 if result.zooms else _EXIT_NOTHING_ACCEPTED


def ingest_zoomed(
    spark: SparkSession,
    files: str,
    catalog: str,
    *,
    map_layer: str,
    method: str,
    resume: bool,
) -> int:
    """Ingest a directory of Web Mercator GeoTIFF files into the map pyramid."""
    result = ingest.ingest_pyramid(
        files, Catalog(spark, catalog), map_layer, method, resume
    )
    return 0 if result.zooms else _EXIT_NOTHING_ACCEPTED


def review(spark: SparkSession, files: str, output: str, *, epsg: int) -> None:
    """Dry-run an ingest: report how much of each GeoTIFF file would be used, without writing a layer."""
    ingest.preview_ingest(spark, files, epsg).write.parquet(output)


def warp(
    spark: SparkSession,
    catalog: str,
    zoom: int,
    *,
    base_layer: str,
    map_layer: str,
    method: str,
) -> None:
    """Build the map pyramid by reprojecting the base layer."""
    layer_catalog = Catalog(spark, catalog)
    ingest.warp_to_pyramid(
        layer_catalog.layer(base_layer), layer_catalog, zoom, map_layer, method
    )


def prepare_dem(
    spark: SparkSession,
    sheets: str,
    zones: str,
    catalog: str,
    output: str,
    *,
    base_layer: str,
) -> None:
    """Mosaic sheets on the base grid, clip them to the zones and export them as GeoTIFF tiles."""
    grid = open_layer_source(spark, catalog).layer(base_layer).grid
    exports.prepare_dem(
        _read_table(spark, sheets, schemas.SHEETS),
        _read_table(spark, zones, schemas.ZONES),
        grid,
        output,
    )


def merge_sheets(
    spark: SparkSession, sheets: str, catalog: str, output: str, *, base_layer: str
) -> None:
    """Merge survey sheets into the base layer, writing rejected sheets to the output directory."""
    updates.merge_sheets(
        Catalog(spark, catalog),
        base_layer,
        _read_table(spark, sheets, schemas.SHEETS),
        output,
    )


def refresh_pyramid(
    spark: SparkSession,
    sheets: str,
    catalog: str,
    output: str,
    *,
    map_layer: str,
    method: str,
) -> None:
    """Update the map pyramid from survey sheets, writing rejected sheets to the output directory."""
    updates.refresh_pyramid(
        Catalog(spark, catalog),
        map_layer,
        _read_table(spark, sheets, schemas.SHEETS),
        output,
        method,
    )


def repair(
    spark: SparkSession, catalog: str, new_layer: str, *, base_layer: str, inpaint: bool
) -> None:
    """Write a copy of the base layer with its voids filled."""
    layer_catalog = Catalog(spark, catalog)
    fill_layer_voids(layer_catalog.layer(base_layer), layer_catalog, new_layer, inpaint)


def despike(
    spark: SparkSession,
    catalog: str,
    new_layer: str,
    output: str,
    *,
    base_layer: str,
    jump: float,
) -> None:
    """Write a copy of the base layer without spikes and pits, and save the replaced cells to the output directory."""
    layer_catalog = Catalog(spark, catalog)
    remove_layer_spikes(
        layer_catalog.layer(base_layer), layer_catalog, new_layer, output, jump
    )


def contours(
    spark: SparkSession, catalog: str, output: str, *, base_layer: str
) -> None:
    """Export the one-metre contour lines of the base layer as GeoJSON."""
    exports.export_contours(open_layer_source(spark, catalog).layer(base_layer), output)


def relief(spark: SparkSession, catalog: str, output: str, *, map_layer: str) -> None:
    """Render a shaded relief image for every tile of the map pyramid."""
    exports.render_relief_tiles(
        open_layer_source(spark, catalog).pyramid(map_layer), output
    )


def changes(
    spark: SparkSession,
    catalog: str,
    version: int,
    output: str,
    *,
    base_layer: str,
    tolerance: float,
) -> None:
    """Report the base layer tiles that have changed since the given version."""
    old, new = Catalog(spark, catalog).rewritten_since(base_layer, version)
    differences.find_changed_tiles(old, new, tolerance).write.parquet(output)


def restore(spark: SparkSession, catalog: str, layer: str, version: int) -> None:
    """Roll back a layer to an earlier version."""
    Catalog(spark, catalog).restore(layer, version)


def audit_pyramid(
    spark: SparkSession,
    catalog: str,
    output: str,
    *,
    map_layer: str,
    method: str,
    tolerance: float,
) -> None:
    """Report how much each map pyramid tile differs from the result of downsampling the next finer zoom level."""
    differences.audit_pyramid(
        open_layer_source(spark, catalog).pyramid(map_layer), method, tolerance
    ).write.parquet(output)


def publish(spark: SparkSession, catalog: str, output: str) -> None:
    """Copy the current version of a catalog to another directory."""
    Catalog(spark, catalog).copy_to(output)


def bucket(
    spark: SparkSession, catalog: str, output: str, *, base_layer: str, map_layer: str
) -> None:
    """Write bucketed copies of both layers so lookups avoid shuffling them. For a dataset, output to its own directory."""
    source = open_layer_source(spark, catalog)
    for name, read_layer in (base_layer, source.layer), (map_layer, source.pyramid):
        stamp = source.stamp(name) if isinstance(source, Dataset) else None
        write_bucketed_layer(read_layer(name), f"{output}/{name}_buckets", stamp=stamp)


def attributes(spark: SparkSession, catalog: str) -> None:
    """List the layers and zoom levels in a catalog."""
    Catalog(spark, catalog).attributes().orderBy("layer_name", "zoom").show(
        _MAX_LEVELS_SHOWN, truncate=False
    )


def serve(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    catalog: str,
    base_layer: str,
    map_layer: str,
    routes: list[str],
) -> None:
    """Process the new requests in a request log."""
    service.process_new_requests(
        spark,
        requests,
        output,
        service.Settings(catalog, base_layer, map_layer),
        routes,
    )


def study(
    spark: SparkSession,
    zones: str,
    catalog: str,
    output: str,
    *,
    base_layer: str,
    levels: list[float],
) -> None:
    """Compute each zone's elevation range and simulate flooding from its minimum elevation."""
    run_study(
        _read_table(spark, zones, schemas.ZONES), catalog, output, base_layer, levels
    )


def analyse(spark: SparkSession, analysis: str, dataset: str, output: str) -> None:
    """Run a built-in analysis on a dataset and write the result as Parquet."""
    queries.analyses()[analysis](spark, dataset).write.parquet(output)


def stream_files(
    spark: SparkSession,
    files: str,
    catalog: str,
    output: str,
    *,
    base_layer: str,
    every: str,
    manifest: str,
) -> None:
    """Merge incoming GeoTIFF files into an existing base layer."""
    layer_catalog = Catalog(spark, catalog)
    layers.ingest_files(
        Landing(files),
        layer_catalog,
        base_layer,
        layer_catalog.level(base_layer).grid,
        output,
        every,
        manifest,
    )


def stream_sheets(
    spark: SparkSession,
    sheets: str,
    zones: str,
    catalog: str,
    output: str,
    *,
    base_layer: str,
    every: str,
) -> None:
    """Merge incoming sheets into the base layer and keep each zone's elevation range up to date."""
    layers.track_ranges(
        Landing(sheets),
        _load_zones(spark, zones, output),
        Catalog(spark, catalog),
        base_layer,
        output,
        every,
    )


def stream_requests(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    catalog: str,
    base_layer: str,
    map_layer: str,
    routes: list[str],
    every: str,
    repeats_within: str,
) -> None:
    """Process a stream of requests of any type."""
    source = Landing(requests, "json", repeats_within=repeats_within)
    answers.serve_requests(
        spark,
        source,
        service.Settings(catalog, base_layer, map_layer),
        output,
        routes,
        every,
    )


def stream_percentages(
    spark: SparkSession,
    requests: str,
    catalog: str,
    output: str,
    *,
    base_layer: str,
    every: str,
    repeats_within: str,
) -> None:
    """Process a stream of flood percentage requests."""
    source = Landing(requests, "json", repeats_within=repeats_within)
    answers.serve_percentages(
        spark,
        source,
        open_layer_source(spark, catalog).layer(base_layer),
        output,
        every,
    )


def stream_values(
    spark: SparkSession,
    probes: str,
    catalog: str,
    output: str,
    *,
    map_layer: str,
    every: str,
    repeats_within: str,
) -> None:
    """Compute the water depth for each incoming probe."""
    source = Landing(probes, repeats_within=repeats_within)
    answers.serve_probes(
        spark,
        source,
        open_layer_source(spark, catalog).pyramid(map_layer),
        output,
        every,
    )


def stream_hours(
    spark: SparkSession,
    probes: str,
    catalog: str,
    output: str,
    *,
    map_layer: str,
    every: str,
    repeats_within: str,
) -> None:
    """Count flooded probes per zone and hour from a stream of probes."""
    source = Landing(probes, repeats_within=repeats_within)
    answers.monitor_probes(
        spark,
        source,
        open_layer_source(spark, catalog).pyramid(map_layer),
        output,
        every,
    )


def stream_tiles(
    spark: SparkSession,
    views: str,
    zones: str,
    catalog: str,
    output: str,
    *,
    map_layer: str,
    every: str,
    repeats_within: str,
) -> None:
    """Maintain a cache of the tile images requested by incoming views."""
    source = Landing(views, repeats_within=repeats_within)
    pyramid = open_layer_source(spark, catalog).pyramid(map_layer)
    answers.cache_tiles(
        spark, source, _load_zones(spark, zones, output), pyramid, output, every
    )


JOBS: tuple[Callable[..., int | None], ...] = (
    ingest_base,
    ingest_zoomed,
    review,
    warp,
    prepare_dem,
    merge_sheets,
    refresh_pyramid,
    repair,
    despike,
    contours,
    relief,
    changes,
    restore,
    audit_pyramid,
    publish,
    bucket,
    attributes,
    serve,
    study,
    analyse,
    stream_files,
    stream_sheets,
    stream_requests,
    stream_percentages,
    stream_values,
    stream_hours,
    stream_tiles,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected job. Invalid arguments print the usage before Spark starts."""
    job_kwargs = vars(_build_parser().parse_args(argv))
    job = job_kwargs.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spate").setLevel(logging.INFO)
    return job(start_session(f"spate {job.__name__}"), **job_kwargs) or 0


def _build_parser() -> argparse.ArgumentParser:
    defaults = service.Settings.from_environment()
    argument_specs = {
        "files": {"help": "folder of GeoTIFF files"},
        "sheets": {"help": "Parquet of survey sheets"},
        "zones": {"help": "Parquet of zones"},
        "probes": {"help": "Parquet of probes"},
        "views": {"help": "Parquet of tile views"},
        "requests": {"help": "folder of requests as JSON lines"},
        "dataset": {"help": "folder of Parquet tables"},
        "output": {"help": "folder to write to"},
        "analysis": {
            "choices": sorted(queries.analyses()),
            "metavar": "analysis",
            "help": "one of %(choices)s",
        },
        "zoom": {"type": int, "help": "finest zoom to make"},
        "catalog": {"default": defaults.catalog, "help": "catalog folder"},
        "base_layer": {
            "default": defaults.base_layer,
            "help": "name of the measuring layer (%(default)s)",
        },
        "map_layer": {
            "default": defaults.map_layer,
            "help": "name of the map pyramid (%(default)s)",
        },
        "method": {
            "default": NEAREST,
            "choices": (NEAREST, MEAN),
            "help": "how coarser zooms are made (%(default)s)",
        },
        "epsg": {
            "default": GEOGRAPHIC_EPSG,
            "choices": (GEOGRAPHIC_EPSG, MERCATOR_EPSG),
            "type": int,
            "help": "system of the files",
        },
        "version": {
            "type": int,
            "help": "number of a version in the layer's folder of attributes",
        },
        "tolerance": {
            "default": 0.0,
            "type": float,
            "help": "metres by which equal ground may differ (%(default)s)",
        },
        "jump": {
            "default": SPIKE_THRESHOLD,
            "type": float,
            "help": "metres by which a spike or pit stands out (%(default)s)",
        },
        "layer": {"help": "name of the layer"},
        "new_layer": {"help": "name of the layer to write"},
        "inpaint": {
            "action": "store_true",
            "help": "fill large gaps too, with a learned model",
        },
        "resume": {
            "action": "store_true",
            "help": "keep the zooms that a stopped run made of the same files",
        },
        "routes": {
            "default": ALL_ROUTES,
            "choices": ALL_ROUTES,
            "nargs": "+",
            "help": "routes to deal with (all)",
        },
        "levels": {
            "default": STUDY_LEVELS,
            "type": float,
            "nargs": "+",
            "help": "metres of water %(default)s",
        },
        "manifest": {
            "help": "Parquet of file_path and modified_at, which overrides the times that storage gives"
        },
        "every": {
            "help": "keep running with a batch every such interval, like '1 minute' (stop when caught up)"
        },
        "repeats_within": {
            "help": "forget an id this long after reading it, like '7 days' (never)"
        },
    }
    parser = argparse.ArgumentParser(
        prog="spate", description="Elevation rasters and flood analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            is_option = parameter.kind is parameter.KEYWORD_ONLY
            subparser.add_argument(
                f"--{name.replace('_', '-')}" if is_option else name,
                **argument_specs[name],
            )
    return parser


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _load_zones(spark: SparkSession, path: str, output: str) -> DataFrame:
    return validate_zones(
        _read_table(spark, path, schemas.ZONES),
        f"{output}/refused_zones/{generate_unique_name()}",
    )
