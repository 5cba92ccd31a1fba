"""First deliveries of a stream's messages, however late another one comes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Offsets that one state entry covers, at a bit each.
OFFSETS = 1 << 16
#: State entries that neighbouring offsets of a partition are dealt over, so that a busy
#: partition keeps as many tasks busy.
LANES = 64


def first_deliveries(events: DataFrame) -> DataFrame:
    """The rows of a stream whose (partition, offset) comes for the first time; of a batch's
    copies, the one that arrived first.

    A watermark would forget messages, or drop late ones. Here the state has one bit for each
    offset, in entries of OFFSETS bits, so all of a topic's history fits: 100 billion messages
    take 12 GB. Columns that Arrow can't carry both ways travel as text or integers.
    """
    times = [f.name for f in events.schema if isinstance(f.dataType, T.TimestampType)]
    maps = {f.name: f.dataType for f in events.schema if isinstance(f.dataType, T.MapType)}
    columns = events.columns
    number = F.floor(F.col("offset") / LANES)
    plain = events.withColumns({
        **{c: F.unix_micros(c) for c in times},
        **{c: F.to_json(c, {"ignoreNullFields": "false"}) for c in maps},
        "_lane": F.pmod("offset", F.lit(LANES)).cast("int"), "_block": F.floor(number / OFFSETS),
        "_bit": F.pmod(number, F.lit(OFFSETS)).cast("int")})

    def keep(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(np.frombuffer(state.get[0], dtype=np.uint8)) if state.exists else np.zeros(OFFSETS, dtype=np.uint8)
        rows = pd.concat(list(frames)).sort_values("arrival_time").drop_duplicates("_bit")
        fresh = rows[seen[rows["_bit"].to_numpy()] == 0]
        seen[fresh["_bit"].to_numpy()] = 1
        state.update((np.packbits(seen).tobytes(),))
        yield fresh

    found = plain.groupBy("partition", "_lane", "_block").applyInPandasWithState(
        keep, plain.schema, T.StructType([T.StructField("seen", T.BinaryType())]), "append", "NoTimeout")
    return found.withColumns({**{c: F.timestamp_micros(c) for c in times},
                              **{c: F.from_json(c, kind) for c, kind in maps.items()}}).select(*columns)
