"""Brute-force cosine similarity search in double precision, without shuffling the corpus."""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from shoplake.llm.batches import BatchIterator, map_batches
from shoplake.sources.scratch import materialize

TileReducer = Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], pa.RecordBatch]

_MAX_BROADCAST_VALUES = 2**22
_TILE_ROWS = 1024


def brute_force_search(
    asked: DataFrame, corpus: DataFrame, report: TileReducer, schema: str
) -> DataFrame:
    """Compare the query vectors in ``asked`` with ``corpus`` and materialize the results.

    ``report`` reduces each tile (query rows, corpus rows and their cosine similarities) to an
    output batch. Both inputs need ``dimension`` and ``unit`` columns. Queries are broadcast in
    blocks of bounded size, and each block requires one full scan of the corpus.
    """
    num_blocks = math.ceil(
        (asked.agg(F.sum("dimension")).first()[0] or 1) / _MAX_BROADCAST_VALUES
    )
    results = []
    for block_id in range(num_blocks):
        query_block = asked.filter(pmod(xxhash64("unit"), lit(num_blocks)) == block_id)
        broadcast_queries = corpus.sparkSession.sparkContext.broadcast(
            query_block.toArrow().combine_chunks()
        )
        search = partial(_search_partition, asked=broadcast_queries, report=report)
        results.append(materialize(map_batches(corpus, search, schema)))
        broadcast_queries.unpersist()
    return reduce(DataFrame.union, results)


def _search_partition(
    batches: BatchIterator, asked: Broadcast, report: TileReducer
) -> BatchIterator:
    for batch in batches:
        for dimension in batch["dimension"].unique().to_pylist():
            corpus_rows, corpus_vectors = _filter_by_dimension(batch, dimension)
            for query_batch in asked.value.to_batches(_TILE_ROWS):
                query_rows, query_vectors = _filter_by_dimension(query_batch, dimension)
                for start in range(0, len(corpus_rows), _TILE_ROWS):
                    tile = slice(start, start + _TILE_ROWS)
                    yield report(
                        query_rows,
                        corpus_rows[tile],
                        query_vectors @ corpus_vectors[tile].T,
                    )


def _filter_by_dimension(
    batch: pa.RecordBatch, dimension: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    batch = batch.filter(batch["dimension"].to_numpy() == dimension)
    return batch, batch["unit"].flatten().to_numpy().reshape(-1, dimension)
