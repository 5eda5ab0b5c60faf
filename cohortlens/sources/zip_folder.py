"""A data source for folders of ZIP archives, read where they lie.

Only the directory at the end of each archive is read to plan the work.  Tasks
then read the bytes of their members and nothing else, piece by piece: a large
member has a task of its own, small ones share one.  Neither an archive nor a
member has to fit in memory or in one value.
"""

from __future__ import annotations

import struct
import sys
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cohortlens.sources.archives import CHUNK_BYTES, check_packing, line_blocks

# Executors need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Packed bytes of the members that share a task.
TASK_BYTES = 16 << 20
#: Archives whose directories are read at the same time.
LISTING_THREADS = 32


class ZipFolder(DataSource):
    """``spark.read.format("zip_lines").load(folder)``: blocks of whole lines of every member."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return "archive_name string, member_name string, first_line bigint, block string"

    def reader(self, schema) -> DataSourceReader:
        return MemberReader(self.options["path"], int(self.options.get("chunkbytes", CHUNK_BYTES)),
                            int(self.options.get("taskbytes", TASK_BYTES)))


class MemberReader(DataSourceReader):
    def __init__(self, folder: str, chunk_bytes: int, task_bytes: int):
        self.folder, self.chunk_bytes, self.task_bytes = folder, chunk_bytes, task_bytes

    def partitions(self) -> list[InputPartition]:
        """The members of all ``.zip`` files in the folder and the folders below, dealt to tasks by their size."""
        files, root = fs.FileSystem.from_uri(self.folder)

        def members(path: str) -> list[tuple]:
            with files.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
                found = [check_packing(info) for info in archive.infolist() if not info.is_dir()]
            name = path.removeprefix(root.rstrip("/") + "/")
            return [(path, name, i.filename, i.header_offset, i.compress_size,
                     i.compress_type == zipfile.ZIP_DEFLATED, i.CRC) for i in found]

        archives = sorted(info.path for info in files.get_file_info(fs.FileSelector(root, recursive=True))
                          if info.is_file and info.path.lower().endswith(".zip"))
        tasks, room = [], 0
        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            for member in (member for found in pool.map(members, archives) for member in found):
                size = member[4]
                if not tasks or size > room:
                    tasks.append([])
                    room = self.task_bytes
                tasks[-1].append(member)
                room -= size
        return [InputPartition(task) for task in tasks]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None or partition.value is None:  # a folder without members
            return
        files, _ = fs.FileSystem.from_uri(self.folder)
        for member in partition.value:
            yield from self.blocks(files, *member)

    def blocks(self, files: fs.FileSystem, path: str, archive_name: str, member_name: str, header: int, size: int,
               deflated: bool, crc: int) -> Iterator[pa.RecordBatch]:
        with files.open_input_file(path) as file:
            # The local header has 30 bytes; its last two numbers are the sizes of the name and the extra field.
            file.seek(header + 26)
            file.seek(header + 30 + sum(struct.unpack("<HH", file.read(4))))
            pieces = (file.read(min(self.chunk_bytes, size - start)) for start in range(0, size, self.chunk_bytes))
            first = 1
            for block in line_blocks(pieces, deflated, crc):
                yield pa.RecordBatch.from_pydict({
                    "archive_name": [archive_name], "member_name": [member_name],
                    "first_line": pa.array([first], pa.int64()), "block": [block.decode("utf-8")]})
                first += block.count(b"\n") + 1


def zip_folder_lines(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES,
                     task_bytes: int = TASK_BYTES) -> DataFrame:
    """One row per line of every member: archive_name (its path in the folder), member_name, line_no, line."""
    spark.dataSource.register(ZipFolder)
    blocks = (spark.read.format(ZipFolder.name()).option("chunkbytes", chunk_bytes).option("taskbytes", task_bytes)
              .load(folder))
    return (blocks.select("archive_name", "member_name", "first_line", F.posexplode(F.split("block", "\n")).alias("nth", "line"))
            .select("archive_name", "member_name", (F.col("first_line") + F.col("nth")).alias("line_no"), "line"))
