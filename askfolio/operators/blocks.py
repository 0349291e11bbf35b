"""Comparing questions with passages in blocks of bounded size, as one matrix product per task.

Only the matches leave a task, never the pairs that were compared.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from askfolio.operators.distances import (
    BOUNDING_BOX_COLUMNS,
    VECTOR_COLUMN,
    MatchSpec,
    match_block,
    attach_question_columns,
    stream_top_k_matches,
    stream_matches,
)
from askfolio.operators.rows import get_top_n_rows
from askfolio.session import ship_package
from askfolio.workers import release_memory
from askfolio.workspace import materialize

DEFAULT_BLOCK_BYTES = 32 << 20

_MIN_BLOCK_ROWS = 8192
_BLOCK_PAIRS_PER_CORE = 8
_QUERY_BATCH_ROWS = 1 << 14
_QUERY_BATCH_HITS = 1 << 16


@dataclass(frozen=True)
class SearchLimits:
    """Bounds on what one task, broadcast or cell holds. They never change a result."""

    broadcast_bytes: int = 32 << 20
    block_bytes: int = DEFAULT_BLOCK_BYTES
    unpruned_blocks: int = 4
    cell_rows: int = 4096

    def unpruned_rows(self, dimension: int) -> float:
        """A group with no more passages than this is never searched by cells."""
        return self.unpruned_blocks * min(
            _MIN_BLOCK_ROWS, self.block_bytes / (4 * dimension)
        )


class BlockLayout:
    """How many blocks each side of each group is cut into.

    Larger blocks mean fewer copies in the shuffle. So they are as large as memory allows, as long
    as the group still has enough pairs of blocks to keep all cores busy. Groups that are ``pooled``
    need only have enough of them together.
    """

    def __init__(
        self,
        questions: DataFrame,
        passages: DataFrame,
        within: Sequence[str],
        block_bytes: int,
        pooled: bool = False,
    ):
        self.within = list(within)
        cores = questions.sparkSession.sparkContext.defaultParallelism
        sides = questions.select(
            *within, array_size(VECTOR_COLUMN).alias("_values")
        ).unionByName(passages.select(*within), allowMissingColumns=True)
        asked = F.count("_values")
        offered = count_if(isnull("_values"))
        shared = sqrt(asked / (cores * _BLOCK_PAIRS_PER_CORE) * offered)
        if pooled:
            each = sides.groupBy(*within).agg((shared**2).alias("_pairs"))
            shared = lit(each.agg(sqrt(F.sum("_pairs"))).first()[0] or 0)
        fitting = block_bytes / (4 * F.max("_values"))
        rows = least(greatest(shared, lit(_MIN_BLOCK_ROWS)), fitting)
        groups = sides.groupBy(*within).agg(
            ceil(asked / rows).alias("_question_blocks"),
            ceil(offered / rows).alias("_passage_blocks"),
        )
        if within:
            # Stored, so that it is broadcast if small and a large group's join is split otherwise.
            filled = groups.where("_question_blocks * _passage_blocks > 0")
            self._groups = materialize(filled, "layout")
        else:
            self._counts = {
                name: max(1, n) for name, n in groups.first().asDict().items()
            }

    def has_more_passage_blocks_than(self, count: int) -> bool:
        if self.within:
            return not self._groups.where(col("_passage_blocks") > count).isEmpty()
        return self._counts["_passage_blocks"] > count

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add ``_question_blocks`` and ``_passage_blocks``. Groups that lack a side drop out."""
        if self.within:
            return rows.join(self._groups, self.within)
        return rows.withColumns(
            {name: lit(n).cast("long") for name, n in self._counts.items()}
        )

    def match(
        self, questions: DataFrame, passages: DataFrame, match: MatchSpec
    ) -> DataFrame:
        """The matches of every question in each block of its group's passages, not yet ranked."""
        ship_package(questions.sparkSession)

        def tiles(side: DataFrame, keys: Sequence[str], own: str, other: str):
            placed = self.attach(side).withColumn(
                own, pmod(xxhash64(*keys), col(f"{own}s"))
            )
            copied = placed.withColumn(
                other, expr(f"explode(sequence(0L, {other}s - 1))")
            )
            tiled = copied.drop(f"{own}s", f"{other}s")
            # Fresh column identities, since both sides descend from the layout.
            renewed = tiled.toDF(*tiled.columns)
            return renewed.groupBy(*self.within, "_question_block", "_passage_block")

        def match_tile(asked: pa.Table, offered: pa.Table) -> pa.Table:
            if not len(asked) or not len(offered):
                return pa.table({})
            return attach_question_columns(
                match_block(asked, offered, match), asked, match
            )

        def pack_tile(asked: pa.Table, offered: pa.Table) -> pa.Table:
            if not len(asked) or not len(offered):
                return pa.table({})
            return pa.table(
                {
                    "asked": [_serialize_block(asked)],
                    "offered": [_serialize_block(offered)],
                }
            )

        def stream_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for sides in zip(*batch.columns):
                    yield from stream_matches(*map(_deserialize_block, sides), match)

        asking = tiles(
            questions, match.question_columns, "_question_block", "_passage_block"
        )
        offering = tiles(
            passages, match.passage_keys, "_passage_block", "_question_block"
        )
        schema = _hit_schema(questions.schema, passages.schema, match)
        if match.k:
            return asking.cogroup(offering).applyInArrow(match_tile, schema)
        # A cogroup returns its rows all at once, and without ``k`` nothing limits their number.
        packed = asking.cogroup(offering).applyInArrow(
            pack_tile, "asked binary, offered binary"
        )
        return packed.mapInArrow(stream_tiles, schema)


def rank_hits(hits: DataFrame, match: MatchSpec) -> DataFrame:
    """The best ``k`` of each question's hits, wherever they were found, with their ``rank``."""
    return get_top_n_rows(
        hits, match.question_columns, ["distance", *match.passage_keys], match.k
    )


def match_in_blocks(
    questions: DataFrame,
    passages: DataFrame,
    match: MatchSpec,
    within: Sequence[str] = (),
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Lay both sides out in blocks and :meth:`BlockLayout.match` them."""
    questions, passages = prune_columns(questions, passages, match, within)
    layout = BlockLayout(
        questions, passages, within, block_bytes, pooled=bool(match.flags)
    )
    return layout.match(questions, passages, match)


def match_few_questions(
    questions: pa.Table, passages: DataFrame, match: MatchSpec
) -> DataFrame:
    """The matches of questions of bounded size in each partition of passages, not yet ranked.

    Comparing and merging take several copies of vectors and hits, so questions go strip by strip.
    """
    ship_package(passages.sparkSession)
    shared = passages.sparkSession.sparkContext.broadcast(questions.combine_chunks())
    strip_rows = min(_QUERY_BATCH_ROWS, max(1, _QUERY_BATCH_HITS // (match.k or 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        strips = [
            asked.slice(start, strip_rows) for start in range(0, len(asked), strip_rows)
        ]
        blocks = map(pa.table, filter(len, batches))
        if match.k:
            yield from stream_top_k_matches(strips, blocks, match)
        else:
            for block in blocks:
                for strip in strips:
                    yield from stream_matches(strip, block, match)
        release_memory()

    schema = _hit_schema(from_arrow_schema(questions.schema), passages.schema, match)
    return passages.mapInArrow(search, schema)


def prune_columns(
    questions: DataFrame, passages: DataFrame, match: MatchSpec, within: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prune both sides by hand, since the planner cannot see into an Arrow function."""
    compared = [*within, *filter(None, [match.different, match.radius]), VECTOR_COLUMN]
    flags = [match.flags] if match.flags else []
    asking, offering = (
        ([], [*BOUNDING_BOX_COLUMNS, *flags]) if match.radius else (flags, flags)
    )
    return (
        questions.select(*dict.fromkeys([*match.question_columns, *compared, *asking])),
        passages.select(*dict.fromkeys([*match.passage_keys, *compared, *offering])),
    )


def _serialize_block(block: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_table(block)
    return sink.getvalue().to_pybytes()


def _deserialize_block(value: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_py(), options=options).read_all()


def _hit_schema(
    questions: StructType, passages: StructType, match: MatchSpec
) -> StructType:
    columns = [questions[name] for name in match.question_columns]
    columns += [passages[name] for name in match.passage_keys]
    fields = [StructField(column.name, column.dataType) for column in columns]
    flags = (
        [StructField(match.flags, LongType())] if match.radius and match.flags else []
    )
    return StructType([*fields, StructField("distance", DoubleType()), *flags])
