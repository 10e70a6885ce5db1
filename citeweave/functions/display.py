"""Vertex position and style columns for graph viewers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

# Canvas dimensions and node styles that the viewer formats expect.
CANVAS_WIDTH = 800
CANVAS_HEIGHT = 600
POSITIONED_NODE_SIZE = 3
METADATA_COLOR = "red"
METADATA_SIZE = 10


def random_position(vid: str, seed: int = 0) -> dict[str, Column]:
    """Return `x` and `y` columns, uniform over the canvas and deterministic per vertex and seed."""

    def uniform(axis: str) -> Column:
        return shiftrightunsigned(xxhash64(vid, lit(seed), lit(axis)), 24) / float(
            1 << 40
        )

    return {"x": uniform("x") * CANVAS_WIDTH, "y": uniform("y") * CANVAS_HEIGHT}


def metadata_style() -> dict[str, Column]:
    """Return the `color` and `size` columns for a metadata file."""
    return {"color": lit(METADATA_COLOR), "size": lit(METADATA_SIZE).cast("long")}
