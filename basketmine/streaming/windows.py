"""A streaming table in which each batch overwrites only the affected windows."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from basketmine.sources.store import TableStore


class WindowedTable:
    """A table with an integer ``window`` column. Writes append, and reads filter to each window's latest write."""

    def __init__(self, store: TableStore, name: str):
        self._store, self._name = store, name

    def write(self, df: DataFrame, windows: Iterable[int]) -> None:
        """Overwrite the given windows with ``df``. Must be called inside an open transaction."""
        latest_writes = self._store.properties.setdefault(
            "latest_writes", {}
        ).setdefault(self._name, {})
        write_no = max(latest_writes.values(), default=0) + 1
        latest_writes.update(dict.fromkeys(map(str, windows), write_no))
        df = df.withColumn("write_no", lit(write_no))
        if set(latest_writes.values()) <= {write_no}:
            self._store.replace(self._name, df)
        else:
            self._store.append(self._name, df, self._latest)

    def read(self, windows: Iterable[int] | None = None) -> DataFrame:
        """Read the given windows (all by default). Spark uses file statistics to skip data from other writes."""
        return self._latest(self._store.read(self._name), windows).drop("write_no")

    def _latest(self, df: DataFrame, windows: Iterable[int] | None = None) -> DataFrame:
        latest_writes = self._store.properties["latest_writes"][self._name]
        windows_by_write = defaultdict(list)
        for window in (
            latest_writes
            if windows is None
            else latest_writes.keys() & map(str, windows)
        ):
            windows_by_write[latest_writes[window]].append(window)
        predicates = (
            f"write_no = {write_no} AND `window` IN ({', '.join(ids)})"
            for write_no, ids in windows_by_write.items()
        )
        return df.filter(" OR ".join(predicates) or "false")
