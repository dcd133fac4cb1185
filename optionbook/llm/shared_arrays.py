"""Broadcasting of bounded-size arrays that are shared by tasks in several stages."""

from __future__ import annotations

from operator import attrgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession


class _BroadcastArray(np.ndarray):
    broadcast: Broadcast | None = None

    def __reduce_ex__(self, protocol: int) -> tuple:
        if self.broadcast is None:
            return np.asarray(self).__reduce_ex__(protocol)
        return attrgetter("value"), (self.broadcast,)


def shared(spark: SparkSession, array: np.ndarray) -> np.ndarray:
    """Broadcast the array and return a view that pickles as a reference to it. Do not mutate the array afterwards.

    Each executor gets one copy, however many closures capture it. Otherwise every closure would be broadcast
    with its own copy, and each copy would remain on the executors' disks.
    """
    broadcast_view = array.view(_BroadcastArray)
    broadcast_view.broadcast = spark.sparkContext.broadcast(np.asarray(array))
    return broadcast_view
