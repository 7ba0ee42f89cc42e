"""Jobs that write a repaired copy of a layer, with voids filled or with spikes and pits removed."""

from __future__ import annotations

from spate.grid import BLOCK_KEY, CELL_KEY
from spate.layer import Layer
from spate.models import inpainting
from spate.operators import spikes
from spate.operators.cells import overlay, to_blocks
from spate.operators.voids import fill_voids
from spate.runtime import materialize
from spate.sources.catalog import Catalog


def fill_layer_voids(
    layer: Layer, catalog: Catalog, name: str, inpaint: bool = False
) -> Layer:
    """Fill the small voids in ``layer``, write the result as ``name`` and return the stored layer.

    With ``inpaint``, large voids are also filled using a terrain model. Valid cells are never modified.
    """
    filled = fill_voids(layer.blocks).select(*CELL_KEY, "elevation")
    if inpaint:
        inpainted = inpainting.inpaint(
            layer.blocks, inpainting.train_terrain_model(layer.blocks)
        )
        filled = filled.unionByName(inpainted.select(*filled.columns))
    patches = to_blocks(filled).withColumnRenamed("cells", "patch")
    joined = layer.blocks.join(patches, BLOCK_KEY, "full")
    catalog.write_layer(
        name,
        Layer(
            layer.grid,
            joined.select(*BLOCK_KEY, overlay("cells", "patch").alias("cells")),
        ),
    )
    return catalog.layer(name)


def remove_layer_spikes(
    layer: Layer,
    catalog: Catalog,
    name: str,
    replaced_folder: str,
    threshold: float = spikes.SPIKE_THRESHOLD,
) -> Layer:
    """Remove spikes and pits from ``layer``, write the result as ``name`` and return the stored layer.

    The stored blocks include counts of the removed spikes and pits. Replaced cells are written to
    ``replaced_folder`` with their old and new elevations.
    """
    cleaned = materialize(spikes.despike(layer.blocks, threshold))
    spikes.explode_replaced_cells(cleaned).write.parquet(replaced_folder)
    catalog.write_layer(name, Layer(layer.grid, cleaned.drop("replaced")))
    return catalog.layer(name)
