"""Store integer vectors as Parquet blocks in Hilbert-curve order, with a zone map for each block.

Rows that are close on the curve are close in space, so each block has a small bounding box. The
zone map stores that box, and interval arithmetic on it bounds the block's inner products with any
query vector.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
    zeroifnull,
)

from askfolio.llm.batches import locate_file, prepare_workers
from askfolio.llm.skew import task_count
from askfolio.sources import files
from askfolio.workspace import materialize

_CURVE_BITS = 8
# A key prefix is the position on a coarser curve, and 256 bits are enough to distinguish blocks.
_KEY_BYTES = 32
_VALUES_PER_FILE = 1 << 24
_POSITION_BITS = 40
_ZONE_MAP_SCHEMA = """
    file string, row_group int, first_place long, least_id long,
    low array<long>, high array<long>, labels array<long>"""


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates as big-endian bytes (Skilling, 2004)."""
    axes = cells.T.astype(np.uint8, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    bit_planes = np.concatenate([axes >> bit & 1 for bit in reversed(range(bits))])
    # The interleaved bits are the Gray code of the Hilbert index.
    return np.packbits(np.bitwise_xor.accumulate(bit_planes).T, axis=1)


def padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert a column of integer lists to a matrix, right-padding short lists with ``fill_value``."""
    matrix = np.full((len(lists), width), fill_value, np.int64)
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(lists).to_numpy()
    return matrix


def write_blocks(points: DataFrame, folder: str, block_rows: int) -> DataFrame:
    """Write rows with ``vec_id``, ``label`` and ``vector`` as blocks, and return their zone maps.

    A block is one row group of a Parquet ``file``. Its zone map holds the minimum (``low``) and
    maximum (``high``) of each dimension, the distinct ``labels``, the minimum id (``least_id``) and
    the position of the first row (``first_place``). Positions increase along the curve. Each task
    attempt writes its own file, and only files referenced by the zone maps are valid.
    """
    spark = points.sparkSession
    vector = col("vector")
    prepare_workers(spark)
    n_rows, n_dims, grid_min, grid_max = points.agg(
        count("*"),
        greatest(F.max(size(vector)), lit(1)),
        # Bound the grid by percentiles so that a few outliers do not reduce its resolution.
        zeroifnull(percentile_approx(array_min(vector), 0.01, 1000)),
        zeroifnull(percentile_approx(array_max(vector), 0.99, 1000)),
    ).first()
    files.make_folder(spark, folder)
    uri = files.as_uri(spark, folder)

    @arrow_udf("binary")
    def compute_hilbert_key(vectors: pa.Array) -> pa.Array:
        normalized = (
            padded_matrix(vectors, n_dims).clip(grid_min, grid_max) - grid_min
        ) / (grid_max - grid_min + 1)
        keys = hilbert_keys(normalized * (1 << _CURVE_BITS), _CURVE_BITS)[
            :, :_KEY_BYTES
        ]
        return pa.array(map(bytes, keys), pa.binary())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_blocks(batches, block_rows)
        if (first_block := next(blocks, None)) is None:
            return
        file_uri = f"{uri}/{uuid.uuid4().hex}.parquet"
        zone_maps = []
        filesystem, path = locate_file(file_uri)
        with pq.ParquetWriter(
            path, first_block.schema, filesystem=filesystem
        ) as writer:
            for row_group, block in enumerate(chain([first_block], blocks)):
                writer.write_table(block, row_group_size=block_rows)
                vectors = padded_matrix(block["vector"], n_dims)
                position = (
                    block["part"][0].as_py() << _POSITION_BITS
                ) + row_group * block_rows
                location = {
                    "file": file_uri,
                    "row_group": np.int32(row_group),
                    "first_place": position,
                }
                id_stats = {"least_id": pc.min(block["vec_id"]).as_py()}
                bounds = {"low": vectors.min(axis=0), "high": vectors.max(axis=0)}
                zone_maps.append(
                    location
                    | id_stats
                    | bounds
                    | {"labels": np.unique(block["label"].to_numpy())}
                )
        yield pa.RecordBatch.from_pylist(zone_maps)

    n_files = max(
        min(task_count(spark), n_rows // block_rows),
        n_rows * n_dims // _VALUES_PER_FILE,
        1,
    )
    sorted_df = (
        points.withColumn("key", compute_hilbert_key(vector))
        .repartitionByRange(n_files, "key", "vec_id")
        .sortWithinPartitions("key", "vec_id")
        .select(*points.columns, spark_partition_id().alias("part"))
    )
    return materialize(
        sorted_df.mapInArrow(write_partition, _ZONE_MAP_SCHEMA), "zone-maps"
    )


class Block:
    """A block described by its zone map. The file is opened lazily, when rows are first read."""

    def __init__(self, zone_map: dict, opened: dict[str, pq.ParquetFile]):
        self.first_place: int = zone_map["first_place"]
        self.least_id: int = zone_map["least_id"]
        self.low, self.high, self.labels = (
            np.array(zone_map[name]) for name in ("low", "high", "labels")
        )
        self._zone = zone_map
        self._opened = opened

    def read(self) -> pa.Table:
        file_uri = self._zone["file"]
        if file_uri not in self._opened:
            filesystem, path = locate_file(file_uri)
            self._opened[file_uri] = pq.ParquetFile(path, filesystem=filesystem)
        return self._opened[file_uri].read_row_group(
            self._zone["row_group"], use_threads=False
        )

    def score_bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each vector's inner product with any point in the box."""
        centre = vectors @ ((self.high + self.low) / 2)
        # Add a tolerance so that rounding errors can never narrow the bounds.
        tolerance = 1e-9 * np.maximum(-self.low, self.high)
        radius = np.abs(vectors) @ ((self.high - self.low) / 2 + tolerance)
        return centre - radius, centre + radius

    def scores(self, vectors: np.ndarray, block_vectors: np.ndarray) -> np.ndarray:
        """Compute inner products with this block's vectors, in the fastest dtype that is exact."""
        max_abs_score = (
            np.abs(vectors) @ np.maximum(-self.low, self.high).astype(float)
        ).max(initial=0)
        dtype = (
            np.float32
            if max_abs_score < 1 << 23
            else np.float64 if max_abs_score < 1 << 52 else np.int64
        )
        return vectors.astype(dtype) @ block_vectors.astype(dtype).T


def open_blocks(zone_maps: pa.Table | pa.RecordBatch) -> Iterator[Block]:
    """Yield a :class:`Block` for each zone map, one file at a time."""
    sorted_batches = pa.table(zone_maps).sort_by("first_place").to_batches(1024)
    rows = (zone_map for batch in sorted_batches for zone_map in batch.to_pylist())
    for _, file_zone_maps in groupby(rows, itemgetter("file")):
        open_files: dict[str, pq.ParquetFile] = {}
        yield from (Block(zone_map, open_files) for zone_map in file_zone_maps)
        for file in open_files.values():
            file.close()


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    remainder = []
    for batch in batches:
        rows = pa.Table.from_batches([*remainder, batch])
        end = len(rows) - len(rows) % block_rows
        yield from (
            rows[start : start + block_rows] for start in range(0, end, block_rows)
        )
        remainder = rows[end:].to_batches() if end < len(rows) else []
    if remainder:
        yield pa.Table.from_batches(remainder)
