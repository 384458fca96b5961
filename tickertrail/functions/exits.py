"""Take-profit and stop-loss exit points for every entry in a price series."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def exit_positions(closes: Column, target: float, stop: float) -> Column:
    """Return the exit index for a position entered at each close in an array of positive closes.

    The exit is the first later zero-based index whose return is at least ``target`` or at most
    ``stop``, or else the last index. Array expressions only allow a forward scan from every close,
    which takes quadratic time. This UDF instead uses binary lifting over a sparse table of highs
    and lows, skipping blocks of 2^k bars that hit neither threshold, largest first.
    """

    def find_exit_indices(prices: np.ndarray) -> np.ndarray:
        sparse_table = [(1, prices, prices)]
        while 2 * sparse_table[-1][0] < len(prices):
            block_size, highs, lows = sparse_table[-1]
            highs = np.maximum(highs[:-block_size], highs[block_size:])
            lows = np.minimum(lows[:-block_size], lows[block_size:])
            sparse_table.append((2 * block_size, highs, lows))

        exit_indices = np.arange(1, len(prices) + 1)
        for block_size, highs, lows in reversed(sparse_table):
            max_return = (highs.take(exit_indices, mode="clip") - prices) / prices
            min_return = (lows.take(exit_indices, mode="clip") - prices) / prices
            exit_indices += block_size * (
                (exit_indices < len(highs))
                & (max_return < target)
                & (min_return > stop)
            )
        return np.minimum(exit_indices, len(prices) - 1).astype(np.int32)

    @pandas_udf("array<int>")
    def exit_indices_udf(batch: pd.Series) -> pd.Series:
        return batch.map(find_exit_indices)

    return exit_indices_udf(closes)
