"""A set of named tables that are built on first use."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from acoledger.session import map_concurrently
from acoledger.sources.scratch import materialize_compact
from acoledger.sources.tables import replace_table, write_table


class TableSet:
    """Base of classes whose ``@table`` attributes are DataFrames that depend on each other.

    A table is a lazy plan until it is written. From then on the attribute is a scan of the
    written files, so whatever is built on it afterwards does not compute it again. Tables
    in ``given`` are taken as they are, in place of their definition.
    """

    def __init__(
        self, spark: SparkSession, given: Mapping[str, DataFrame] | None = None
    ):
        self.spark = spark
        self._tables = dict(given or {})
        self._final = set(self._tables)
        # Where a table is to be written; None stands for scratch space.
        self._destinations: dict[str, str | None] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._failure: Exception | None = None
        self._writer = replace_table

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def write(
        self, paths: Mapping[str, str], are_unseen: bool = False
    ) -> dict[str, DataFrame]:
        """Replace the table at each path with the one named, side by side where independent.

        After the first failure, running jobs are cancelled and no other table is started.
        New paths that no reader knows yet ``are_unseen``, and are written without a switch.
        """
        self._writer = write_table if are_unseen else replace_table
        self._final -= {
            name for name in paths if self._destinations.get(name) != paths[name]
        }
        self._destinations.update(paths)

        def written(name: str) -> DataFrame:
            try:
                return self[name]
            except Exception as error:
                self._failure = self._failure or error
                raise

        try:
            return dict(
                zip(paths, map_concurrently(self.spark, written, paths), strict=True)
            )
        finally:
            self._failure = None

    def plan_storing(self, *names: str) -> None:
        """Have tables written to scratch space when next used, unless they are written anyway."""
        for name in names:
            self._destinations.setdefault(name, None)

    def prepare(self, *names: str) -> list[DataFrame]:
        """Get several tables, running the writes that they wait for side by side."""
        return map_concurrently(self.spark, self.__getitem__, names)

    def store(self, *names: str) -> list[DataFrame]:
        """Compute tables that will be read more than once, and return them."""
        self.plan_storing(*names)
        return self.prepare(*names)

    def _replace(self, name: str, rows: DataFrame, path: str) -> DataFrame:
        return self._writer(rows, path)

    def _resolve(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._tables:
                self._tables[name] = define()
            if name in self._destinations and name not in self._final:
                if self._failure:
                    raise self._failure
                rows = self._tables[name]
                path = self._destinations[name]
                written = (
                    self._replace(name, rows, path)
                    if path
                    else materialize_compact(rows, name)
                )
                self._tables[name] = written
                self._final.add(name)
            return self._tables[name]


def table(definition: Callable[[TableSet], DataFrame]) -> property:
    """Declare a method of a ``TableSet`` as the definition of the table of its name."""

    def read(tables: TableSet) -> DataFrame:
        return tables._resolve(definition.__name__, lambda: definition(tables))

    return property(read, doc=definition.__doc__)
