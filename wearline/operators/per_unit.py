"""Apply a user-defined pandas function to each unit's trajectory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wearline.functions.sql import all_not_null
from wearline.schema import UNIT_KEY
from wearline.session import estimate_num_partitions


def apply_per_unit(
    readings: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    order_by: Sequence[str] = ("cycle",),
) -> DataFrame:
    """Call ``func`` with all rows of each unit, sorted by ``order_by``. Its output must match ``schema``.

    There is no fallback for large units, so the longest trajectory must fit in one task's memory.
    """
    key_columns = list(UNIT_KEY)

    def apply_to_complete_units(batches: list[pd.DataFrame]) -> pd.DataFrame:
        pdf = pd.concat(batches, ignore_index=True)
        bounds = [*np.flatnonzero(~pdf.duplicated(key_columns)), len(pdf)]
        return pd.concat(
            func(pdf.iloc[start:end].reset_index(drop=True))
            for start, end in pairwise(bounds)
        )

    # Trajectories are short, so many fit in one Arrow batch; applyInPandas would serialize each one separately.
    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            last_unit_start = np.flatnonzero(~batch.duplicated(key_columns))[-1]
            if last_unit_start:
                yield apply_to_complete_units([*buffer, batch.iloc[:last_unit_start]])
                buffer = []
            buffer.append(batch.iloc[last_unit_start:])
        if buffer:
            yield apply_to_complete_units(buffer)

    partitioned = readings.where(all_not_null(*UNIT_KEY)).repartition(
        estimate_num_partitions(readings), *UNIT_KEY
    )
    return partitioned.sortWithinPartitions(*reversed(UNIT_KEY), *order_by).mapInPandas(
        process_partition, schema
    )
