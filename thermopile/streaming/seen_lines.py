"""Dropping redelivered lines from a stream, with one bit of state for each line.

Lines are grouped by file and range of line numbers. The state of a group is a
bitmap of the line numbers seen, of 8 KB at most, so a long file spreads over
many groups and nothing about a line's text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

LINES_PER_RANGE = 1 << 16
RANGE = "_range"


def _first_seen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows whose line number this group has not met before."""
    seen = np.zeros(LINES_PER_RANGE, bool)
    if state.exists:
        bits = np.unpackbits(np.frombuffer(state.get[0], np.uint8))
        seen[:len(bits)] = bits
    for frame in frames:
        at = frame["line_no"].to_numpy() % LINES_PER_RANGE
        fresh = ~seen[at] & ~pd.Series(at).duplicated().to_numpy()
        seen[at] = True
        yield frame.loc[fresh].drop(columns=RANGE)
    state.update((np.packbits(seen).tobytes().rstrip(b"\0"),))


def drop_seen_lines(lines: DataFrame) -> DataFrame:
    """One row for each (``file_name``, ``line_no``) of a stream, however late its copies arrive.

    Both columns must be filled. Other columns are kept from the first copy.
    """
    in_ranges = lines.withColumn(RANGE, F.floor(F.col("line_no") / LINES_PER_RANGE))
    return in_ranges.groupBy("file_name", RANGE).applyInPandasWithState(
        _first_seen, lines.schema, "seen BINARY", "append", GroupStateTimeout.NoTimeout)
