"""Several tables that change together, one version at a time.

Each table is a list of folders of Parquet files. A writer puts its rows into new folders,
then publishes one small file that lists the folders of all tables. So readers see a whole
change or nothing of it, in every table, and a writer that stops half-way leaves only
folders that no version lists. There is one writer at a time, such as a stream.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Folders of one size class that are merged into one of the next.
MERGED_FOLDERS = 8
#: Versions that stay readable after newer ones were published.
KEPT_VERSIONS = 10


@dataclass(frozen=True)
class Version:
    number: int = 0
    #: By table: [folder, how often its rows have been merged].
    folders: dict[str, list[list]] = field(default_factory=dict)
    #: What the writer wants to remember, such as the last batch it has stored.
    marks: dict = field(default_factory=dict)


class VersionedTables:
    """Tables under ``path``, by name with their schemas. ``partitions`` names the column a
    table is partitioned by, if any."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, StructType],
                 partitions: dict[str, str] | None = None):
        self.spark, self.path, self.schemas, self.partitions = spark, path, schemas, partitions or {}
        self._published: list[Version] = []
        self._wrote: set[tuple[str, str]] = set()

    def _file_system(self, *names: str):
        """Hadoop's file system and the path of a file under this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *names]))
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), path

    def current(self) -> Version:
        """The newest version; an empty one before the first commit."""
        files, folder = self._file_system("versions")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        newest = max((name for name in names if name.endswith(".json")), default=None)
        if newest is None:
            return Version()
        files, path = self._file_system("versions", newest)
        stream = files.open(path)
        try:
            return Version(**json.loads(bytes(stream.readAllBytes()).decode()))
        finally:
            stream.close()

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        """All rows of a table in the current or the given version."""
        return self.rows(table, [name for name, _ in (version or self.current()).folders.get(table, [])])

    def rows(self, table: str, folders: list[str]) -> DataFrame:
        """The rows of some of a table's folders, published or not."""
        if not folders:
            return self.spark.createDataFrame([], self.schemas[table])
        root = f"{self.path}/{table}"
        reader = self.spark.read.option("basePath", root).schema(self.schemas[table])
        return reader.parquet(*[f"{root}/{name}" for name in folders]).select(*self.schemas[table].names)

    def write(self, table: str, rows: DataFrame) -> str:
        """Write rows to a new folder, which no reader sees before it is published."""
        name = f"commit=c{uuid.uuid4().hex}"
        writer = rows.select(*self.schemas[table].names).write
        if table in self.partitions:
            writer = writer.partitionBy(self.partitions[table])
        writer.parquet(f"{self.path}/{table}/{name}")
        self._wrote.add((table, name))
        return name

    def publish(self, add: dict[str, str] | None = None, replace: dict[str, str] | None = None, **marks) -> Version:
        """Add written folders to some tables, let others consist of one alone, and set
        ``marks``, all at once."""
        before = self.current()
        folders = before.folders | {table: [[name, 0]] for table, name in (replace or {}).items()}
        for table, name in (add or {}).items():
            folders[table] = [*folders.get(table, []), [name, 0]]
        return self._publish(before, folders, before.marks | marks)

    def compact(self, table: str, reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Merge folders once MERGED_FOLDERS of equal standing have gathered, so that a table
        keeps few folders and each row is rewritten a logarithmic number of times.

        ``reduce`` may drop rows that others in the same folders replace.
        """
        while True:
            before = self.current()
            standing = [merged for _, merged in before.folders.get(table, [])]
            full = next((n for n in sorted(set(standing)) if standing.count(n) >= MERGED_FOLDERS), None)
            if full is None:
                return
            merged = [f for f in before.folders[table] if f[1] == full]
            rest = [f for f in before.folders[table] if f[1] != full]
            rows = reduce(self.read(table, Version(folders={table: merged})))
            folders = before.folders | {table: [[self.write(table, rows), full + 1], *rest]}
            self._publish(before, folders, before.marks)

    def _publish(self, before: Version, folders: dict, marks: dict) -> Version:
        version = Version(before.number + 1, folders, marks)
        files, draft = self._file_system("versions", f"{uuid.uuid4().hex}.draft")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(asdict(version)).encode()))
        out.close()
        target = self._file_system("versions", _file_name(version))[1]
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"version {version.number} of {self.path} has been published by another writer")
        self._published.append(version)
        while len(self._published) > KEPT_VERSIONS:
            self._retire(self._published.pop(0))
        return version

    def _retire(self, old: Version) -> None:
        """Delete an old version that this object published, and those of its folders that this
        object wrote and no newer version lists."""
        files, path = self._file_system("versions", _file_name(old))
        files.delete(path, False)
        used = {(table, name) for version in self._published for table, found in version.folders.items() for name, _ in found}
        for table, found in old.folders.items():
            for name, _ in found:
                if (table, name) in self._wrote - used:
                    files.delete(self._file_system(table, name)[1], True)
                    self._wrote.remove((table, name))


def _file_name(version: Version) -> str:
    return f"{version.number:012d}.json"
