"""Sudden rises of tags against their own recent history, kept as stream state."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

BURST_COLUMNS = "start long, tag string, n long, mean_before double"
_HISTORY = "starts array<bigint>, tags array<string>, counts array<bigint>"


class HistoryPerTag(StatefulProcessor):
    """Takes the counts (start, tag, n) of complete intervals for a share of all tags, ``start`` in
    seconds, and gives those that are bursts. The counts of the last ``history`` intervals are remembered."""

    def __init__(self, least: int, factor: float, interval_s: int, history: int):
        self.least, self.factor, self.interval_s, self.history = least, factor, interval_s, history

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._past = handle.getValueState("past", _HISTORY)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows))[["start", "tag", "n"]]
        known = new
        if self._past.exists():
            known = pd.concat([pd.DataFrame(dict(zip(("start", "tag", "n"), self._past.get()))), new])
        reach = self.interval_s * self.history
        many = new[new["n"] >= self.least].copy()
        many["mean_before"] = self._total_before(known, many, reach) / self.history
        # intervals complete in order, so later ones begin after all of these
        kept = known[known["start"] > known["start"].max() - reach]
        self._past.update((kept["start"].tolist(), kept["tag"].tolist(), kept["n"].tolist()))
        yield many.loc[many["n"] >= self.factor * many["mean_before"], ["start", "tag", "n", "mean_before"]]

    @staticmethod
    def _total_before(known: pd.DataFrame, asked: pd.DataFrame, reach: int) -> np.ndarray:
        """How often each asked tag occurs in the ``reach`` seconds before its interval."""
        # all counts in one line, tag after tag and by time, so that a running total answers for any span
        tags = pd.Index(known["tag"].unique())
        first = known["start"].min()
        width = known["start"].max() - first + 1
        place = (tags.get_indexer(known["tag"]) * width + known["start"] - first).to_numpy(np.int64)
        order = np.argsort(place)
        total = np.concatenate([[0], np.cumsum(known["n"].to_numpy(np.int64)[order])])
        of_tag, end = tags.get_indexer(asked["tag"]) * width, (asked["start"] - first).to_numpy(np.int64)
        since, until = (np.searchsorted(place[order], of_tag + np.maximum(x, 0)) for x in (end - reach, end))
        return total[until] - total[since]

    def close(self) -> None:
        pass
