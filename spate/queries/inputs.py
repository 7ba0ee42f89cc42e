"""Cleaned inputs shared by the queries."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr

from spate.layer import Layer
from spate.operators import scenarios, shapes, sheets, views
from spate.operators.cover import ShapeCoverage
from spate.runtime import materialize, run_concurrently, work_folder
from spate.sources.catalog import Catalog
from spate.sources.dataset import Dataset
from spate.sources.logs import write_json_lines
from spate.sources.replay import unpack_files

LEVEL_KEY = ["scenario_id", "level_idx"]
MAP_ZOOMS = [10, 11, 12, 13]
FINEST_ZOOM = MAP_ZOOMS[-1]


class Inputs(Dataset):
    """A dataset with validated, deduplicated tables, each computed at most once."""

    @cached_property
    def base(self) -> Layer:
        """The base layer, used for measurements."""
        return self.layer()

    @cached_property
    def zones(self) -> DataFrame:
        """The valid zones, with their parsed ``geom``."""
        return materialize(
            shapes.get_valid_zones(shapes.parse_zones(self.table("zones")))
        )

    @property
    def cover(self) -> ShapeCoverage:
        """The base layer coverage of all zones."""
        return ShapeCoverage.of_zones(self.zones, self.base)

    @property
    def scenario_cover(self) -> ShapeCoverage:
        """The base layer coverage of the zones that have a scenario."""
        return ShapeCoverage.of_zones(self.zones, self.base, self.table("scenarios"))

    @property
    def scenarios(self) -> DataFrame:
        """The scenarios with a valid zone and a datum."""
        return scenarios.get_valid_scenarios(self.table("scenarios"), self.zones)

    @property
    def level_floods(self) -> DataFrame:
        """One row per valid scenario and flood level."""
        return scenarios.explode_levels(self.scenarios)

    @property
    def top_floods(self) -> DataFrame:
        """One row per valid scenario at its maximum flood level, excluding scenarios with no levels."""
        return scenarios.with_max_level(self.scenarios)

    @property
    def sheets(self) -> DataFrame:
        """The valid survey sheets."""
        return sheets.get_valid_sheets(self.table("survey_sheets"))

    @cached_property
    def views(self) -> DataFrame:
        """The valid tile views."""
        return materialize(views.get_valid_views(self.table("tile_views"), self.zones))

    def new_folder(self, label: str) -> str:
        """Return an unused folder path in the cluster's shared storage."""
        return work_folder(self.spark, label)

    def new_catalog(self, *layer_names: str) -> Catalog:
        """Create a catalog in a new folder and write all zoom levels of the named layers to it."""
        catalog = Catalog(self.spark, self.new_folder("catalog"))
        writes = [
            partial(catalog.write, name, self.grids[name], self.blocks(name))
            for name in layer_names
        ]
        run_concurrently(self.spark, *writes)
        return catalog

    def unpacked_files(self, prefix: str = "") -> tuple[str, int]:
        """Extract archived files whose paths start with ``prefix`` to a new folder. Return its path and file count."""
        folder = self.new_folder("files")
        return folder, unpack_files(self._files(prefix), folder)

    def file_manifest(self, prefix: str = "") -> str:
        """Write a table of paths and original modification times for :meth:`unpacked_files` and return its folder."""
        folder = self.new_folder("manifest")
        self._files(prefix).select("file_path", "modified_at").write.parquet(folder)
        return folder

    def request_log(self) -> str:
        """Write the archived requests to a new folder as JSON lines and return its path."""
        folder = self.new_folder("requests")
        write_json_lines(self.table("api_requests"), folder)
        return folder

    def _files(self, prefix: str) -> DataFrame:
        files = self.table("dem_files").where(col("file_path").startswith(prefix))
        return files.withColumn("file_path", substr("file_path", lit(len(prefix) + 1)))
