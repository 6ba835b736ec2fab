"""A Spark data source that upserts rows by key into a shared folder: the local counterpart of a database connector.

It behaves as connectors of key-value and wide-column stores do: appending a row replaces the one with its key. Rows are
dealt to parts by their key. A write adds files and then names them in a commit, so one that broke off adds nothing; a read
takes each part's newest row for every key. Register it with ``spark.dataSource.register(UpsertFolder)``.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

PARTS = 8


@dataclass
class Written(WriterCommitMessage):
    """The files of one task, as (part, name)."""

    files: list[tuple[int, str]]


@dataclass
class Part(InputPartition):
    """Files that may hold a key of this part, oldest first."""

    files: list[str]


class Folder:
    """``files/`` holds rows, ``commits/<number>`` the names of files that count."""

    def __init__(self, options: dict[str, str]):
        self.fs, self.path = FileSystem.from_uri(options["path"])
        self.key = options["key"]

    def commits(self) -> list[str]:
        found = self.fs.get_file_info(FileSelector(f"{self.path}/commits", allow_not_found=True))
        return sorted(info.path for info in found)


class Writer(Folder, DataSourceArrowWriter):
    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        writers: dict[int, pq.ParquetWriter] = {}
        files = []
        self.fs.create_dir(f"{self.path}/files")
        for batch in iterator:
            parts = pa.array([zlib.crc32(str(key).encode()) % PARTS for key in batch.column(self.key).to_pylist()], pa.int32())
            for part in pc.unique(parts).to_pylist():
                if part not in writers:
                    files.append((part, f"{uuid.uuid4().hex}.parquet"))
                    writers[part] = pq.ParquetWriter(f"{self.path}/files/{files[-1][1]}", batch.schema, filesystem=self.fs)
                writers[part].write_batch(batch.filter(pc.equal(parts, part)))
        for writer in writers.values():
            writer.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        files = [file for message in messages if message for file in message.files]
        self.fs.create_dir(f"{self.path}/commits")
        with self.fs.open_output_stream(f"{self.path}/commits/{len(self.commits()):09d}") as out:
            out.write(json.dumps(files).encode())


class Reader(Folder, DataSourceReader):
    def partitions(self) -> list[Part]:
        parts = [Part([]) for _ in range(PARTS)]
        for commit in self.commits():
            with self.fs.open_input_stream(commit) as file:
                for part, name in json.loads(file.read()):
                    parts[part].files.append(name)
        return parts

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for name in reversed(partition.files):
            rows = pq.read_table(f"{self.path}/files/{name}", filesystem=self.fs)
            newest = {key: at for at, key in enumerate(rows.column(self.key).to_pylist()) if key not in seen}
            seen |= newest.keys()
            yield from rows.take(pa.array(sorted(newest.values()), pa.int64())).to_batches()


class UpsertFolder(DataSource):
    """Options: ``path``, ``key`` (the column that identifies a row) and ``schema`` (the table's columns as DDL)."""

    @classmethod
    def name(cls) -> str:
        return "upsert-folder"

    def schema(self) -> str:
        return self.options["schema"]

    def reader(self, schema) -> Reader:
        return Reader(self.options)

    def writer(self, schema, overwrite: bool) -> Writer:
        return Writer(self.options)
