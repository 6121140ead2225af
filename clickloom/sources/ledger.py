"""An append-only table that uses per-batch min/max statistics to serve range lookups without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.sources.files import load_or_compute
from clickloom.sources.stored import StoredTable


class BatchLog:
    """A log of numbered batches, each with a cached row count and the min/max of an integer ``column``."""

    def __init__(self, table: StoredTable, column: str) -> None:
        self.stored = table
        self._column = column
        self._notes: dict[int, list[int | None]] = {}

    def between(self, low: int | None, high: int | None, before: int) -> DataFrame:
        """Return rows in ``[low, high]`` from batches numbered below ``before``, pruning non-overlapping batches."""
        overlapping = []
        for batch_no in range(0 if low is None else before):
            batch_min, batch_max = self.span(batch_no)
            if batch_min is not None and batch_min <= high and low <= batch_max:
                overlapping.append(batch_no)
        df = self.stored.read_paths(
            [
                commit.path
                for batch_no in overlapping
                for commit in self.stored.commits(batch_no)
            ]
        )
        return df.filter(F.col(self._column).between(low, high))

    def near(self, batch_no: int, reach: int = 0) -> DataFrame:
        """Return rows from earlier batches that fall in this batch's range, extended by ``reach`` on both sides."""
        low, high = self.span(batch_no)
        return (
            self.between(None, None, batch_no)
            if low is None
            else self.between(low - reach, high + reach, batch_no)
        )

    def span(self, batch_no: int) -> list[int | None]:
        """Return the min and max value of a stored batch. Both are ``None`` if the batch is empty."""
        return self._note(batch_no)[:2]

    def size(self, batch_no: int) -> int:
        """Return the row count of a stored batch, recounting only if its cached statistics lack the count."""
        _, _, *cached_count = self._note(batch_no)
        return cached_count[0] if cached_count else self.stored.read(batch_no).count()

    def _note(self, batch_no: int) -> list[int | None]:
        if batch_no not in self._notes:
            self._notes[batch_no] = load_or_compute(
                self.stored.spark,
                f"{self.stored.folder}/_spans/{batch_no}.json",
                lambda: self.stored.read(batch_no)
                .agg(F.min(self._column), F.max(self._column), F.count("*"))
                .first(),
            )
        return self._notes[batch_no]
